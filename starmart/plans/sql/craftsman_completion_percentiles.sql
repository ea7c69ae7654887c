SELECT c.craftsman_name, c.craftsman_email, count(*) AS n,
       quantile_cont(d.days_to_complete, 0.25) AS p25, quantile_cont(d.days_to_complete, 0.5) AS p50,
       quantile_cont(d.days_to_complete, 0.75) AS p75, quantile_cont(d.days_to_complete, 0.9) AS p90
FROM details d JOIN craftsmen c USING (craftsman_id)
WHERE d.days_to_complete IS NOT NULL
GROUP BY d.craftsman_id, c.craftsman_name, c.craftsman_email
