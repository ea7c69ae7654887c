, customer_months AS (
  SELECT DISTINCT customer_id, year(order_created_date) * 12 + month(order_created_date) - 1 AS m FROM details
), firsts AS (
  SELECT customer_id, min(m) AS first_m FROM customer_months GROUP BY customer_id
)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS report_period, count(*) AS customers,
       count(*) FILTER (WHERE m > first_m) AS returning,
       count(*) FILTER (WHERE m > first_m) / count(*) AS rate
FROM customer_months JOIN firsts USING (customer_id)
GROUP BY m
