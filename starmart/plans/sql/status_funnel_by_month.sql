SELECT report_period, order_status, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY report_period) AS share
FROM details GROUP BY report_period, order_status
