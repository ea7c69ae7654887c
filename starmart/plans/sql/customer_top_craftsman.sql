SELECT u.customer_name, u.customer_email, t.top_master, t.top_count
FROM top t JOIN customers u USING (customer_id)
