SELECT CAST(year(order_created_date) AS INTEGER) AS year, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(product_price) AS DECIMAL(25,2)) AS revenue
FROM details WHERE order_created_date < DATE '2022-01-01'
GROUP BY year(order_created_date)
