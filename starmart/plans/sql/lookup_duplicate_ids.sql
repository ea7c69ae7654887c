SELECT 'src3_craftsmen' AS table_name, craftsman_id AS id, CAST(NULL AS BIGINT) AS second_id, count(*) AS rows,
       count(DISTINCT (craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email))
         AS versions
FROM src3_craftsmen GROUP BY craftsman_id HAVING count(*) > 1
UNION ALL
SELECT 'src3_customers', customer_id, NULL, count(*),
       count(DISTINCT (customer_id, customer_name, customer_address, customer_birthday, customer_email))
FROM src3_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'ext_customers', customer_id, NULL, count(*),
       count(DISTINCT (customer_id, customer_name, customer_address, customer_birthday, customer_email))
FROM ext_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'src2_masters_products', product_id, craftsman_id, count(*),
       count(DISTINCT (craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
                       product_id, product_name, product_description, product_type, product_price))
FROM src2_masters_products GROUP BY product_id, craftsman_id HAVING count(*) > 1
