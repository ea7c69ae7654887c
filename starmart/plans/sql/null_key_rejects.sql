SELECT *, CASE WHEN craftsman_name IS NULL THEN 'craftsman_name'
               WHEN craftsman_email IS NULL THEN 'craftsman_email'
               WHEN product_name IS NULL THEN 'product_name'
               WHEN product_description IS NULL THEN 'product_description'
               WHEN product_price IS NULL THEN 'product_price'
               WHEN customer_name IS NULL THEN 'customer_name'
               WHEN customer_email IS NULL THEN 'customer_email'
               ELSE 'order_created_date' END AS reason
FROM consolidated
WHERE craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL
   OR product_description IS NULL OR product_price IS NULL OR customer_name IS NULL
   OR customer_email IS NULL OR order_created_date IS NULL
