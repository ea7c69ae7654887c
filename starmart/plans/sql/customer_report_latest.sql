SELECT row_number() OVER (ORDER BY report_period, customer_id) AS id, * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY report_period DESC) AS rn FROM report)
WHERE rn = 1
