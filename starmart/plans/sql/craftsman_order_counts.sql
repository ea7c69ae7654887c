SELECT u.customer_name, u.customer_email, pc.craftsman_name, pc.craftsman_email, pc.orders
FROM pair_counts pc JOIN customers u USING (customer_id)
