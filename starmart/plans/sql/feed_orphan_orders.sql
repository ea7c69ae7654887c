SELECT 'catalogue' AS feed, 'product' AS missing, o.order_id, o.order_created_date
FROM src2_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM src2_masters_products m
                  WHERE m.product_id = o.product_id AND m.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'normalised', 'craftsman', o.order_id, o.order_created_date
FROM src3_orders o
WHERE NOT EXISTS (SELECT 1 FROM src3_craftsmen c WHERE c.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'normalised', 'customer', o.order_id, o.order_created_date
FROM src3_orders o
WHERE EXISTS (SELECT 1 FROM src3_craftsmen c WHERE c.craftsman_id = o.craftsman_id)
  AND NOT EXISTS (SELECT 1 FROM src3_customers u WHERE u.customer_id = o.customer_id)
UNION ALL
SELECT 'external', 'customer', o.order_id, o.order_created_date
FROM ext_products_orders o
WHERE NOT EXISTS (SELECT 1 FROM ext_customers u WHERE u.customer_id = o.customer_id)
