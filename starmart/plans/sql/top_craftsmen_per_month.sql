SELECT report_period, CAST(rank AS INTEGER) AS rank, craftsman_name, craftsman_email, orders, share
FROM (SELECT report_period, craftsman_name, craftsman_email, count(*) AS orders,
             count(*) / sum(count(*)) OVER (PARTITION BY report_period) AS share,
             row_number() OVER (PARTITION BY report_period
                                ORDER BY count(*) DESC, craftsman_name, craftsman_email) AS rank
      FROM details GROUP BY report_period, craftsman_id, craftsman_name, craftsman_email)
WHERE rank <= 3
