SELECT row_number() OVER (ORDER BY report_period, customer_id) AS id, *
FROM report
