, customer_months AS (
  SELECT DISTINCT customer_id, year(order_created_date) * 12 + month(order_created_date) - 1 AS m FROM details
), firsts AS (
  SELECT customer_id, min(m) AS c FROM customer_months GROUP BY customer_id
), sizes AS (
  SELECT c, count(*) AS cohort_size FROM firsts GROUP BY c
)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort, CAST(m - c AS INTEGER) AS months_after,
       cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM customer_months JOIN firsts USING (customer_id) JOIN sizes USING (c)
GROUP BY c, m - c, cohort_size
