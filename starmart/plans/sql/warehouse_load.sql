-- One load of the feeds into an empty warehouse, as named relations:
-- conformed feeds, consolidated rows, members with ids, the fact with ids, and
-- order details. Other reference queries continue this WITH list.
WITH wide AS (
  SELECT order_id, order_created_date, order_completion_date, order_status,
         craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
         product_id, product_name, product_description, product_type, product_price,
         customer_id, customer_name, customer_address, customer_birthday, customer_email
  FROM src1_wide_orders
), catalogue AS (
  SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
         m.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email,
         m.product_id, m.product_name, m.product_description, m.product_type, m.product_price,
         o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
  FROM src2_orders_customers o
  JOIN src2_masters_products m ON o.product_id = m.product_id AND o.craftsman_id = m.craftsman_id
), normalised AS (
  SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
         c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email,
         o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
         u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
  FROM src3_orders o
  JOIN src3_craftsmen c ON o.craftsman_id = c.craftsman_id
  JOIN src3_customers u ON o.customer_id = u.customer_id
), external AS (
  SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
         o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
         o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
         u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
  FROM ext_products_orders o
  JOIN ext_customers u ON o.customer_id = u.customer_id
), consolidated AS (
  SELECT * FROM wide UNION SELECT * FROM catalogue UNION SELECT * FROM normalised UNION SELECT * FROM external
), accepted AS (
  SELECT * FROM consolidated
  WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL AND product_name IS NOT NULL
    AND product_description IS NOT NULL AND product_price IS NOT NULL AND customer_name IS NOT NULL
    AND customer_email IS NOT NULL AND order_created_date IS NOT NULL
), craftsmen AS (
  SELECT row_number() OVER (ORDER BY craftsman_name, craftsman_email) AS craftsman_id,
         craftsman_name, craftsman_email, craftsman_address, craftsman_birthday
  FROM (SELECT *, row_number() OVER (PARTITION BY craftsman_name, craftsman_email
               ORDER BY order_created_date DESC NULLS LAST, craftsman_address DESC NULLS LAST,
                        craftsman_birthday DESC NULLS LAST) AS rn
        FROM consolidated WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL)
  WHERE rn = 1
), products AS (
  SELECT row_number() OVER (ORDER BY product_name, product_description, product_price) AS product_id,
         product_name, product_description, product_price, product_type
  FROM (SELECT *, row_number() OVER (PARTITION BY product_name, product_description, product_price
               ORDER BY order_created_date DESC NULLS LAST, product_type DESC NULLS LAST) AS rn
        FROM consolidated
        WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL)
  WHERE rn = 1
), customers AS (
  SELECT row_number() OVER (ORDER BY customer_name, customer_email) AS customer_id,
         customer_name, customer_email, customer_address, customer_birthday
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_name, customer_email
               ORDER BY order_created_date DESC NULLS LAST, customer_address DESC NULLS LAST,
                        customer_birthday DESC NULLS LAST) AS rn
        FROM consolidated WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL)
  WHERE rn = 1
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY craftsman_name, craftsman_email, product_name, product_description, product_price,
                        customer_name, customer_email, order_created_date
           ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST,
                    order_id NULLS FIRST, order_created_date NULLS FIRST, order_completion_date NULLS FIRST,
                    order_status NULLS FIRST, craftsman_id NULLS FIRST, craftsman_name NULLS FIRST,
                    craftsman_address NULLS FIRST, craftsman_birthday NULLS FIRST, craftsman_email NULLS FIRST,
                    product_id NULLS FIRST, product_name NULLS FIRST, product_description NULLS FIRST,
                    product_type NULLS FIRST, product_price NULLS FIRST, customer_id NULLS FIRST,
                    customer_name NULLS FIRST, customer_address NULLS FIRST, customer_birthday NULLS FIRST,
                    customer_email NULLS FIRST) AS fact_rank
  FROM accepted
), fact AS (
  SELECT row_number() OVER (ORDER BY c.craftsman_id, p.product_id, u.customer_id, r.order_created_date) AS order_id,
         c.craftsman_id, p.product_id, u.customer_id,
         r.order_created_date, r.order_completion_date, r.order_status
  FROM ranked r
  JOIN craftsmen c ON r.craftsman_name = c.craftsman_name AND r.craftsman_email = c.craftsman_email
  JOIN products p ON r.product_name = p.product_name AND r.product_description = p.product_description
                 AND r.product_price = p.product_price
  JOIN customers u ON r.customer_name = u.customer_name AND r.customer_email = u.customer_email
  WHERE r.fact_rank = 1
), details AS (
  SELECT f.order_id, f.craftsman_id, f.product_id, f.customer_id,
         c.craftsman_name, c.craftsman_email, c.craftsman_address, c.craftsman_birthday,
         p.product_name, p.product_description, p.product_price, p.product_type,
         u.customer_name, u.customer_email, u.customer_address, u.customer_birthday,
         f.order_created_date, f.order_completion_date, f.order_status,
         CAST(datediff('day', f.order_created_date, f.order_completion_date) AS INTEGER) AS days_to_complete,
         strftime(f.order_created_date, '%Y-%m') AS report_period
  FROM fact f
  JOIN craftsmen c USING (craftsman_id)
  JOIN products p USING (product_id)
  JOIN customers u USING (customer_id)
), metrics AS (
  SELECT customer_id, report_period,
         CAST(sum(product_price) * 0.9 AS DECIMAL(15,2)) AS customer_expenses,
         CAST(round(sum(product_price) * 0.1, 0) AS BIGINT) AS platform_money,
         count(*) AS count_order,
         CAST(CAST((2 * CAST(sum(product_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100
              AS DECIMAL(10,2)) AS avg_price_order,
         CAST(quantile_cont(days_to_complete, 0.5) AS DECIMAL(10,1)) AS median_time_order_completed,
         count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
         count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
         count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
         count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
         count(*) FILTER (WHERE order_status IS NOT NULL AND order_status <> 'done') AS count_order_not_done
  FROM details
  GROUP BY customer_id, report_period
), pair_counts AS (
  SELECT customer_id, craftsman_id, craftsman_name, craftsman_email, count(*) AS orders
  FROM details
  GROUP BY customer_id, craftsman_id, craftsman_name, craftsman_email
), top AS (
  SELECT customer_id, craftsman_name AS top_master, orders AS top_count
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
               ORDER BY orders DESC, craftsman_name, craftsman_email, craftsman_id) AS rn
        FROM pair_counts)
  WHERE rn = 1
), report AS (
  SELECT u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email,
         m.customer_expenses, m.platform_money, m.count_order, m.avg_price_order,
         m.median_time_order_completed, t.top_master, m.count_order_created, m.count_order_in_progress,
         m.count_order_delivery, m.count_order_done, m.count_order_not_done, m.report_period
  FROM metrics m
  JOIN top t USING (customer_id)
  JOIN customers u USING (customer_id)
)
