SELECT 'customer' AS member_kind,
       lower(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) AS folded_name,
       lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS folded_email,
       count(DISTINCT (customer_name, customer_email)) AS variants, count(*) AS orders
FROM consolidated WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
GROUP BY 2, 3 HAVING count(DISTINCT (customer_name, customer_email)) > 1
UNION ALL
SELECT 'craftsman',
       lower(regexp_replace(craftsman_name, '^\s+|\s+$', '', 'g')),
       lower(regexp_replace(craftsman_email, '^\s+|\s+$', '', 'g')),
       count(DISTINCT (craftsman_name, craftsman_email)), count(*)
FROM consolidated WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
GROUP BY 2, 3 HAVING count(DISTINCT (craftsman_name, craftsman_email)) > 1
