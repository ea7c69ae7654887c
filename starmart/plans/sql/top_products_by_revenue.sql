SELECT year, CAST(rank AS INTEGER) AS rank, product_name, product_description, product_price, revenue, orders
FROM (SELECT CAST(year(order_created_date) AS INTEGER) AS year, product_name, product_description, product_price,
             CAST(sum(product_price) AS DECIMAL(25,2)) AS revenue, count(*) AS orders,
             row_number() OVER (PARTITION BY year(order_created_date)
                                ORDER BY sum(product_price) DESC, count(*) DESC, product_name,
                                         product_description, product_price) AS rank
      FROM details
      GROUP BY year(order_created_date), product_id, product_name, product_description, product_price)
WHERE rank <= 10
