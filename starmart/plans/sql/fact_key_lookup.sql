SELECT c.craftsman_id, p.product_id, u.customer_id,
       a.craftsman_name, a.craftsman_email, a.product_name, a.product_description, a.product_price,
       a.customer_name, a.customer_email, a.order_created_date, a.order_completion_date, a.order_status
FROM accepted a
JOIN craftsmen c ON a.craftsman_name = c.craftsman_name AND a.craftsman_email = c.craftsman_email
JOIN products p ON a.product_name = p.product_name AND a.product_description = p.product_description
               AND a.product_price = p.product_price
JOIN customers u ON a.customer_name = u.customer_name AND a.customer_email = u.customer_email
