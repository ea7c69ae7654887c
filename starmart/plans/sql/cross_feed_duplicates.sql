, tagged AS (
  SELECT *, 'wide' AS feed FROM wide UNION ALL SELECT *, 'catalogue' FROM catalogue
  UNION ALL SELECT *, 'normalised' FROM normalised UNION ALL SELECT *, 'external' FROM external
)
SELECT order_id, order_created_date, count(*) AS occurrences, list_sort(list_distinct(list(feed))) AS feeds
FROM tagged
GROUP BY order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name,
         craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description,
         product_type, product_price, customer_id, customer_name, customer_address, customer_birthday,
         customer_email
HAVING count(*) > 1
