, pairs AS (SELECT DISTINCT craftsman_id, customer_id FROM details)
, sizes AS (SELECT craftsman_id, count(*) AS customers FROM pairs GROUP BY craftsman_id)
, shared AS (
  SELECT a.craftsman_id, b.craftsman_id AS related_id, count(*) AS common_customers
  FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.craftsman_id <> b.craftsman_id
  GROUP BY a.craftsman_id, b.craftsman_id)
, rated AS (
  SELECT c.craftsman_name, c.craftsman_email, r.craftsman_name AS related_name, r.craftsman_email AS related_email,
         s.craftsman_id, s.common_customers, s.common_customers / (n.customers + m.customers - s.common_customers) AS similarity
  FROM shared s JOIN sizes n USING (craftsman_id) JOIN sizes m ON m.craftsman_id = s.related_id
  JOIN craftsmen c ON c.craftsman_id = s.craftsman_id JOIN craftsmen r ON r.craftsman_id = s.related_id)
, placed AS (
  SELECT *, row_number() OVER (PARTITION BY craftsman_id ORDER BY similarity DESC, common_customers DESC,
                               related_name, related_email) AS rank FROM rated)
SELECT craftsman_name, craftsman_email, CAST(rank AS INTEGER) AS rank, related_name, related_email, common_customers, similarity
FROM placed WHERE rank <= 10
