-- Transitive closure of the links between customer keys (a recursive subquery), then the
-- smallest key and the size of each cluster.
, keys AS (
  SELECT customer_name, customer_email, row_number() OVER (ORDER BY customer_name, customer_email) AS key_id
  FROM (SELECT DISTINCT customer_name, customer_email FROM consolidated
        WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL)
), tokens AS (
  SELECT DISTINCT k.key_id, t.token
  FROM (SELECT customer_name, customer_email,
               'e' || lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS token
        FROM consolidated WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
        UNION ALL
        SELECT customer_name, customer_email,
               'n' || lower(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) || chr(1) || customer_address
        FROM consolidated
        WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL AND customer_address IS NOT NULL) t
  JOIN keys k USING (customer_name, customer_email)
), links AS (
  SELECT DISTINCT a.key_id AS a, b.key_id AS b FROM tokens a JOIN tokens b USING (token)
)
SELECT k.customer_name, k.customer_email, h.customer_name AS cluster_name, h.customer_email AS cluster_email,
       c.cluster_size
FROM (SELECT a AS key_id, min(b) AS label
      FROM (WITH RECURSIVE reach(a, b) AS (
              SELECT a, b FROM links
              UNION
              SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
            SELECT a, b FROM reach)
      GROUP BY a) m
JOIN keys k ON k.key_id = m.key_id
JOIN keys h ON h.key_id = m.label
JOIN (SELECT label, count(*) AS cluster_size
      FROM (SELECT a, min(b) AS label
            FROM (WITH RECURSIVE reach(a, b) AS (
                    SELECT a, b FROM links
                    UNION
                    SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
                  SELECT a, b FROM reach)
            GROUP BY a)
      GROUP BY label) c ON c.label = m.label
