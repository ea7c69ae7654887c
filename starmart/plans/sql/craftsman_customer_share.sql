, pairs AS (SELECT craftsman_id, customer_id, count(*) AS n FROM details GROUP BY craftsman_id, customer_id)
SELECT c.craftsman_name, c.craftsman_email, CAST(sum(p.n) AS BIGINT) AS orders, count(*) AS customers,
       max(p.n) AS top_customer_orders, max(p.n) / sum(p.n) AS top_share
FROM pairs p JOIN craftsmen c USING (craftsman_id)
GROUP BY p.craftsman_id, c.craftsman_name, c.craftsman_email
