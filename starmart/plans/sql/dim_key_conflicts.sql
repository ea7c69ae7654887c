SELECT 'craftsman' AS member_kind, k.craftsman_name AS key_1, k.craftsman_email AS key_2,
       CAST(NULL AS DECIMAL(15,2)) AS key_price, k.sets AS attribute_sets, c.craftsman_address AS chosen
FROM (SELECT craftsman_name, craftsman_email, count(DISTINCT (craftsman_address, craftsman_birthday)) AS sets
      FROM consolidated WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
      GROUP BY craftsman_name, craftsman_email) k
JOIN craftsmen c USING (craftsman_name, craftsman_email)
WHERE k.sets > 1
UNION ALL
SELECT 'product', k.product_name, k.product_description, k.product_price, k.sets, p.product_type
FROM (SELECT product_name, product_description, product_price, count(DISTINCT (product_type, 0)) AS sets
      FROM consolidated
      WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
      GROUP BY product_name, product_description, product_price) k
JOIN products p USING (product_name, product_description, product_price)
WHERE k.sets > 1
UNION ALL
SELECT 'customer', k.customer_name, k.customer_email, NULL, k.sets, u.customer_address
FROM (SELECT customer_name, customer_email, count(DISTINCT (customer_address, customer_birthday)) AS sets
      FROM consolidated WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
      GROUP BY customer_name, customer_email) k
JOIN customers u USING (customer_name, customer_email)
WHERE k.sets > 1
