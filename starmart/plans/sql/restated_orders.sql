, tagged AS (
  SELECT *, 'wide' AS feed FROM wide UNION ALL SELECT *, 'catalogue' FROM catalogue
  UNION ALL SELECT *, 'normalised' FROM normalised UNION ALL SELECT *, 'external' FROM external
), row_feeds AS (
  SELECT DISTINCT order_id, order_created_date, order_completion_date, order_status, craftsman_id,
         craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name,
         product_description, product_type, product_price, customer_id, customer_name, customer_address,
         customer_birthday, customer_email, feed
  FROM tagged
)
SELECT feed, order_id, count(DISTINCT (order_completion_date, order_status)) AS states,
       first(order_status ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST)
         AS kept_status,
       first(order_completion_date ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST)
         AS kept_completion_date
FROM row_feeds
GROUP BY feed, order_id
HAVING count(DISTINCT (order_completion_date, order_status)) > 1
