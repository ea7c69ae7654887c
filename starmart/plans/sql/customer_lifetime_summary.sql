SELECT u.customer_name, u.customer_email, count(*) AS orders,
       CAST(sum(d.product_price) * 0.9 AS DECIMAL(15,2)) AS customer_expenses,
       CAST(round(sum(d.product_price) * 0.1, 0) AS BIGINT) AS platform_money,
       count(DISTINCT d.report_period) AS active_months,
       min(d.order_created_date) AS first_order_date, max(d.order_created_date) AS last_order_date,
       any_value(t.top_master) AS top_master
FROM details d JOIN customers u USING (customer_id) JOIN top t USING (customer_id)
GROUP BY d.customer_id, u.customer_name, u.customer_email
