SELECT 'feed_rows:wide' AS stage, count(*) AS rows FROM src1_wide_orders
UNION ALL SELECT 'feed_rows:catalogue', count(*) FROM src2_orders_customers
UNION ALL SELECT 'feed_rows:normalised', count(*) FROM src3_orders
UNION ALL SELECT 'feed_rows:external', count(*) FROM ext_products_orders
UNION ALL SELECT 'conformed:wide', count(*) FROM wide
UNION ALL SELECT 'conformed:catalogue', count(*) FROM catalogue
UNION ALL SELECT 'conformed:normalised', count(*) FROM normalised
UNION ALL SELECT 'conformed:external', count(*) FROM external
UNION ALL SELECT 'consolidated', count(*) FROM consolidated
UNION ALL SELECT 'null_key_rejects', (SELECT count(*) FROM consolidated) - (SELECT count(*) FROM accepted)
UNION ALL SELECT 'fact_key_conflicts', count(*) FROM ranked WHERE fact_rank > 1
UNION ALL SELECT 'fact_rows', count(*) FROM fact
UNION ALL SELECT 'craftsman_members', count(*) FROM craftsmen
UNION ALL SELECT 'product_members', count(*) FROM products
UNION ALL SELECT 'customer_members', count(*) FROM customers
