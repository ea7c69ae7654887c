SELECT craftsman_name, craftsman_email, product_name, product_description, product_price,
       customer_name, customer_email, order_created_date, order_completion_date, order_status,
       TIMESTAMP '2025-01-02 00:00:00' AS load_dttm
FROM details
