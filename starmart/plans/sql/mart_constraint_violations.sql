-- Constraint violations of the report rows: required columns, decimal ranges, unique id and key.
, mart_rows AS (SELECT row_number() OVER (ORDER BY report_period, customer_id) AS id, * FROM report)
SELECT 'null:customer_id' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE customer_id IS NULL
UNION ALL
SELECT 'null:customer_name' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE customer_name IS NULL
UNION ALL
SELECT 'null:customer_address' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE customer_address IS NULL
UNION ALL
SELECT 'null:customer_birthday' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE customer_birthday IS NULL
UNION ALL
SELECT 'null:customer_email' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE customer_email IS NULL
UNION ALL
SELECT 'null:customer_expenses' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE customer_expenses IS NULL
UNION ALL
SELECT 'null:platform_money' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE platform_money IS NULL
UNION ALL
SELECT 'null:count_order' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE count_order IS NULL
UNION ALL
SELECT 'null:avg_price_order' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE avg_price_order IS NULL
UNION ALL
SELECT 'null:top_master' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE top_master IS NULL
UNION ALL
SELECT 'null:count_order_created' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE count_order_created IS NULL
UNION ALL
SELECT 'null:count_order_in_progress' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE count_order_in_progress IS NULL
UNION ALL
SELECT 'null:count_order_delivery' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE count_order_delivery IS NULL
UNION ALL
SELECT 'null:count_order_done' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE count_order_done IS NULL
UNION ALL
SELECT 'null:count_order_not_done' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE count_order_not_done IS NULL
UNION ALL
SELECT 'null:report_period' AS rule, customer_name, customer_email, report_period FROM mart_rows WHERE report_period IS NULL
UNION ALL
SELECT 'overflow:customer_expenses', customer_name, customer_email, report_period FROM mart_rows WHERE abs(customer_expenses) >= 1e13
UNION ALL
SELECT 'overflow:avg_price_order', customer_name, customer_email, report_period FROM mart_rows WHERE abs(avg_price_order) >= 1e8
UNION ALL
SELECT 'overflow:median_time_order_completed', customer_name, customer_email, report_period FROM mart_rows WHERE abs(median_time_order_completed) >= 1e9
UNION ALL
SELECT 'null:id', customer_name, customer_email, report_period FROM mart_rows WHERE id IS NULL
UNION ALL
SELECT 'duplicate:key', any_value(customer_name), any_value(customer_email), report_period FROM mart_rows GROUP BY customer_id, report_period HAVING count(*) > 1
UNION ALL
SELECT 'duplicate:id', customer_name, customer_email, report_period FROM mart_rows WHERE id IN (SELECT id FROM mart_rows GROUP BY id HAVING count(*) > 1)
