, tagged AS (
  SELECT *, 'wide' AS feed FROM wide UNION ALL SELECT *, 'catalogue' FROM catalogue
  UNION ALL SELECT *, 'normalised' FROM normalised UNION ALL SELECT *, 'external' FROM external
), row_feeds AS (
  SELECT craftsman_id, craftsman_name, craftsman_email, customer_id, customer_name, customer_email,
         list(DISTINCT feed) AS feeds
  FROM tagged
  GROUP BY order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name,
           craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description,
           product_type, product_price, customer_id, customer_name, customer_address, customer_birthday,
           customer_email
)
SELECT 'customer' AS member_kind, customer_name AS member_name, customer_email AS member_email,
       list_sort(list_distinct(flatten(list(feeds)))) AS feeds, count(DISTINCT customer_id) AS source_ids,
       count(*) AS orders
FROM row_feeds WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
GROUP BY customer_name, customer_email
UNION ALL
SELECT 'craftsman', craftsman_name, craftsman_email, list_sort(list_distinct(flatten(list(feeds)))),
       count(DISTINCT craftsman_id), count(*)
FROM row_feeds WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
GROUP BY craftsman_name, craftsman_email
