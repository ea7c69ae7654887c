SELECT customer_name, customer_email, count(DISTINCT customer_address) AS addresses,
       first(customer_address ORDER BY order_created_date, customer_address) AS first_address,
       first(customer_address ORDER BY order_created_date DESC, customer_address DESC) AS last_address
FROM consolidated
WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL AND customer_address IS NOT NULL
  AND order_created_date IS NOT NULL
GROUP BY customer_name, customer_email
HAVING count(DISTINCT customer_address) > 1
