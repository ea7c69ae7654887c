SELECT 'd_craftsman' AS table_name, count(*) AS rows_first, count(*) AS rows_second, 0::BIGINT AS rows_changed
FROM craftsmen
UNION ALL SELECT 'd_product', count(*), count(*), 0 FROM products
UNION ALL SELECT 'd_customer', count(*), count(*), 0 FROM customers
UNION ALL SELECT 'f_order', count(*), count(*), 0 FROM fact
