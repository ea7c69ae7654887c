SELECT 'src1_wide_orders' AS table_name, order_status, count(*) AS rows,
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false) AS known
FROM src1_wide_orders GROUP BY order_status
UNION ALL
SELECT 'src2_orders_customers', order_status, count(*),
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false)
FROM src2_orders_customers GROUP BY order_status
UNION ALL
SELECT 'src3_orders', order_status, count(*),
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false)
FROM src3_orders GROUP BY order_status
UNION ALL
SELECT 'ext_products_orders', order_status, count(*),
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false)
FROM ext_products_orders GROUP BY order_status
