SELECT customer_name, customer_email, report_period, customer_expenses,
       lag(report_period) OVER w AS prev_period, lag(customer_expenses) OVER w AS prev_expenses,
       CAST(customer_expenses - lag(customer_expenses) OVER w AS DECIMAL(16,2)) AS change
FROM report
WINDOW w AS (PARTITION BY customer_id ORDER BY report_period)
