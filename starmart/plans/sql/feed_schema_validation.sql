-- Row count, nulls and distinct non-null values of every declared feed column.
SELECT 'src1_wide_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(DISTINCT order_id) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'order_created_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_created_date IS NULL) AS nulls, count(DISTINCT order_created_date) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'order_completion_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_completion_date IS NULL) AS nulls, count(DISTINCT order_completion_date) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_status IS NULL) AS nulls, count(DISTINCT order_status) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'craftsman_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_id IS NULL) AS nulls, count(DISTINCT craftsman_id) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'craftsman_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_name IS NULL) AS nulls, count(DISTINCT craftsman_name) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'craftsman_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_address IS NULL) AS nulls, count(DISTINCT craftsman_address) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'craftsman_birthday' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_birthday IS NULL) AS nulls, count(DISTINCT craftsman_birthday) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'craftsman_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_email IS NULL) AS nulls, count(DISTINCT craftsman_email) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(DISTINCT product_id) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'product_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_name IS NULL) AS nulls, count(DISTINCT product_name) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'product_description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_description IS NULL) AS nulls, count(DISTINCT product_description) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'product_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_type IS NULL) AS nulls, count(DISTINCT product_type) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'product_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_price IS NULL) AS nulls, count(DISTINCT product_price) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'customer_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_name IS NULL) AS nulls, count(DISTINCT customer_name) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'customer_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_address IS NULL) AS nulls, count(DISTINCT customer_address) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'customer_birthday' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_birthday IS NULL) AS nulls, count(DISTINCT customer_birthday) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src1_wide_orders' AS table_name, 'customer_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_email IS NULL) AS nulls, count(DISTINCT customer_email) AS distinct_values FROM src1_wide_orders
UNION ALL
SELECT 'src2_masters_products' AS table_name, 'craftsman_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_id IS NULL) AS nulls, count(DISTINCT craftsman_id) AS distinct_values FROM src2_masters_products
UNION ALL
SELECT 'src2_masters_products' AS table_name, 'craftsman_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_name IS NULL) AS nulls, count(DISTINCT craftsman_name) AS distinct_values FROM src2_masters_products
UNION ALL
SELECT 'src2_masters_products' AS table_name, 'craftsman_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_address IS NULL) AS nulls, count(DISTINCT craftsman_address) AS distinct_values FROM src2_masters_products
UNION ALL
SELECT 'src2_masters_products' AS table_name, 'craftsman_birthday' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_birthday IS NULL) AS nulls, count(DISTINCT craftsman_birthday) AS distinct_values FROM src2_masters_products
UNION ALL
SELECT 'src2_masters_products' AS table_name, 'craftsman_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_email IS NULL) AS nulls, count(DISTINCT craftsman_email) AS distinct_values FROM src2_masters_products
UNION ALL
SELECT 'src2_masters_products' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(DISTINCT product_id) AS distinct_values FROM src2_masters_products
UNION ALL
SELECT 'src2_masters_products' AS table_name, 'product_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_name IS NULL) AS nulls, count(DISTINCT product_name) AS distinct_values FROM src2_masters_products
UNION ALL
SELECT 'src2_masters_products' AS table_name, 'product_description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_description IS NULL) AS nulls, count(DISTINCT product_description) AS distinct_values FROM src2_masters_products
UNION ALL
SELECT 'src2_masters_products' AS table_name, 'product_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_type IS NULL) AS nulls, count(DISTINCT product_type) AS distinct_values FROM src2_masters_products
UNION ALL
SELECT 'src2_masters_products' AS table_name, 'product_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_price IS NULL) AS nulls, count(DISTINCT product_price) AS distinct_values FROM src2_masters_products
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(DISTINCT order_id) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'order_created_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_created_date IS NULL) AS nulls, count(DISTINCT order_created_date) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'order_completion_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_completion_date IS NULL) AS nulls, count(DISTINCT order_completion_date) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'order_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_status IS NULL) AS nulls, count(DISTINCT order_status) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'craftsman_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_id IS NULL) AS nulls, count(DISTINCT craftsman_id) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(DISTINCT product_id) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'customer_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_name IS NULL) AS nulls, count(DISTINCT customer_name) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'customer_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_address IS NULL) AS nulls, count(DISTINCT customer_address) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'customer_birthday' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_birthday IS NULL) AS nulls, count(DISTINCT customer_birthday) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src2_orders_customers' AS table_name, 'customer_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_email IS NULL) AS nulls, count(DISTINCT customer_email) AS distinct_values FROM src2_orders_customers
UNION ALL
SELECT 'src3_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(DISTINCT order_id) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_orders' AS table_name, 'order_created_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_created_date IS NULL) AS nulls, count(DISTINCT order_created_date) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_orders' AS table_name, 'order_completion_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_completion_date IS NULL) AS nulls, count(DISTINCT order_completion_date) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_status IS NULL) AS nulls, count(DISTINCT order_status) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_orders' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(DISTINCT product_id) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_orders' AS table_name, 'product_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_name IS NULL) AS nulls, count(DISTINCT product_name) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_orders' AS table_name, 'product_description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_description IS NULL) AS nulls, count(DISTINCT product_description) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_orders' AS table_name, 'product_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_type IS NULL) AS nulls, count(DISTINCT product_type) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_orders' AS table_name, 'product_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_price IS NULL) AS nulls, count(DISTINCT product_price) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_orders' AS table_name, 'craftsman_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_id IS NULL) AS nulls, count(DISTINCT craftsman_id) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM src3_orders
UNION ALL
SELECT 'src3_craftsmen' AS table_name, 'craftsman_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_id IS NULL) AS nulls, count(DISTINCT craftsman_id) AS distinct_values FROM src3_craftsmen
UNION ALL
SELECT 'src3_craftsmen' AS table_name, 'craftsman_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_name IS NULL) AS nulls, count(DISTINCT craftsman_name) AS distinct_values FROM src3_craftsmen
UNION ALL
SELECT 'src3_craftsmen' AS table_name, 'craftsman_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_address IS NULL) AS nulls, count(DISTINCT craftsman_address) AS distinct_values FROM src3_craftsmen
UNION ALL
SELECT 'src3_craftsmen' AS table_name, 'craftsman_birthday' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_birthday IS NULL) AS nulls, count(DISTINCT craftsman_birthday) AS distinct_values FROM src3_craftsmen
UNION ALL
SELECT 'src3_craftsmen' AS table_name, 'craftsman_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_email IS NULL) AS nulls, count(DISTINCT craftsman_email) AS distinct_values FROM src3_craftsmen
UNION ALL
SELECT 'src3_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM src3_customers
UNION ALL
SELECT 'src3_customers' AS table_name, 'customer_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_name IS NULL) AS nulls, count(DISTINCT customer_name) AS distinct_values FROM src3_customers
UNION ALL
SELECT 'src3_customers' AS table_name, 'customer_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_address IS NULL) AS nulls, count(DISTINCT customer_address) AS distinct_values FROM src3_customers
UNION ALL
SELECT 'src3_customers' AS table_name, 'customer_birthday' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_birthday IS NULL) AS nulls, count(DISTINCT customer_birthday) AS distinct_values FROM src3_customers
UNION ALL
SELECT 'src3_customers' AS table_name, 'customer_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_email IS NULL) AS nulls, count(DISTINCT customer_email) AS distinct_values FROM src3_customers
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(DISTINCT order_id) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'order_created_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_created_date IS NULL) AS nulls, count(DISTINCT order_created_date) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'order_completion_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_completion_date IS NULL) AS nulls, count(DISTINCT order_completion_date) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_status IS NULL) AS nulls, count(DISTINCT order_status) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'craftsman_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_id IS NULL) AS nulls, count(DISTINCT craftsman_id) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'craftsman_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_name IS NULL) AS nulls, count(DISTINCT craftsman_name) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'craftsman_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_address IS NULL) AS nulls, count(DISTINCT craftsman_address) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'craftsman_birthday' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_birthday IS NULL) AS nulls, count(DISTINCT craftsman_birthday) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'craftsman_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE craftsman_email IS NULL) AS nulls, count(DISTINCT craftsman_email) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(DISTINCT product_id) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'product_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_name IS NULL) AS nulls, count(DISTINCT product_name) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'product_description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_description IS NULL) AS nulls, count(DISTINCT product_description) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'product_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_type IS NULL) AS nulls, count(DISTINCT product_type) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'product_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_price IS NULL) AS nulls, count(DISTINCT product_price) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_products_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM ext_products_orders
UNION ALL
SELECT 'ext_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM ext_customers
UNION ALL
SELECT 'ext_customers' AS table_name, 'customer_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_name IS NULL) AS nulls, count(DISTINCT customer_name) AS distinct_values FROM ext_customers
UNION ALL
SELECT 'ext_customers' AS table_name, 'customer_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_address IS NULL) AS nulls, count(DISTINCT customer_address) AS distinct_values FROM ext_customers
UNION ALL
SELECT 'ext_customers' AS table_name, 'customer_birthday' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_birthday IS NULL) AS nulls, count(DISTINCT customer_birthday) AS distinct_values FROM ext_customers
UNION ALL
SELECT 'ext_customers' AS table_name, 'customer_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_email IS NULL) AS nulls, count(DISTINCT customer_email) AS distinct_values FROM ext_customers
