, priced AS (
  SELECT product_name, product_description, count(*) AS prices, min(product_price) AS min_price,
         max(product_price) AS max_price
  FROM products GROUP BY product_name, product_description HAVING count(*) > 1
), sold AS (
  SELECT p.product_name, p.product_description, count(*) AS orders
  FROM fact f JOIN products p USING (product_id) GROUP BY p.product_name, p.product_description
)
SELECT product_name, product_description, prices, min_price, max_price, coalesce(orders, 0) AS orders
FROM priced LEFT JOIN sold USING (product_name, product_description)
