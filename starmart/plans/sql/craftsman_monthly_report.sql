, monthly AS (
  SELECT craftsman_id, report_period, sum(product_price) AS revenue, count(*) AS n,
         quantile_cont(days_to_complete, 0.5) AS med,
         count(*) FILTER (WHERE order_status = 'done') AS done,
         count(*) FILTER (WHERE order_status IS NOT NULL AND order_status <> 'done') AS not_done,
         count(DISTINCT customer_id) AS customers
  FROM details GROUP BY craftsman_id, report_period
), favourite_type AS (
  SELECT craftsman_id, product_type AS top_product_type
  FROM (SELECT craftsman_id, product_type,
               row_number() OVER (PARTITION BY craftsman_id ORDER BY count(*) DESC, product_type) AS rn
        FROM details WHERE product_type IS NOT NULL GROUP BY craftsman_id, product_type)
  WHERE rn = 1
)
SELECT c.craftsman_name, c.craftsman_email, m.report_period,
       CAST(m.revenue AS DECIMAL(25,2)) AS revenue,
       CAST(m.revenue * 0.9 AS DECIMAL(15,2)) AS craftsman_money,
       CAST(round(m.revenue * 0.1, 0) AS BIGINT) AS platform_money,
       m.n AS count_order,
       CAST(CAST((2 * CAST(m.revenue * 100 AS HUGEINT) + m.n) // (2 * m.n) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2))
         AS avg_price_order,
       CAST(m.med AS DECIMAL(10,1)) AS median_time_order_completed,
       m.done AS count_order_done, m.not_done AS count_order_not_done, m.customers AS count_customers,
       t.top_product_type
FROM monthly m JOIN craftsmen c USING (craftsman_id) LEFT JOIN favourite_type t USING (craftsman_id)
