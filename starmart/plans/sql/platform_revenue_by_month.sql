SELECT report_period, CAST(sum(product_price) AS DECIMAL(25,2)) AS gross,
       CAST(sum(product_price) * 0.1 AS DECIMAL(26,3)) AS platform_money, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, count(DISTINCT craftsman_id) AS craftsmen
FROM details GROUP BY report_period
