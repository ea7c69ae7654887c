SELECT product_type, report_period, CAST(sum(product_price) AS DECIMAL(25,2)) AS revenue, count(*) AS orders,
       CAST(CAST((2 * CAST(sum(product_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(10,2)) AS avg_price
FROM details GROUP BY product_type, report_period
