SELECT craftsman_name, craftsman_email, product_name, product_description, product_price,
       customer_name, customer_email, order_created_date, product_type, customer_address,
       customer_birthday, order_completion_date, order_status, days_to_complete, report_period
FROM details
