SELECT f.craftsman_id, f.product_id, f.customer_id, c.craftsman_name, c.craftsman_email, p.product_name,
       p.product_description, p.product_price, u.customer_name, u.customer_email, f.order_created_date,
       f.order_completion_date, f.order_status
FROM fact f JOIN craftsmen c USING (craftsman_id) JOIN products p USING (product_id)
JOIN customers u USING (customer_id)
