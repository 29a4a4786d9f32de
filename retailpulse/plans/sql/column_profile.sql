SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(order_id) AS BIGINT) AS n_nulls, CAST(count(DISTINCT order_id) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(customer_id) AS BIGINT) AS n_nulls, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(order_status) AS BIGINT) AS n_nulls, CAST(count(DISTINCT order_status) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(order_purchase_timestamp) AS BIGINT) AS n_nulls, CAST(count(DISTINCT order_purchase_timestamp) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND NOT ((regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_purchase_timestamp, 1, 4) <> '0000') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS BIGINT) AS n_unreadable FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(order_approved_at) AS BIGINT) AS n_nulls, CAST(count(DISTINCT order_approved_at) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE order_approved_at IS NOT NULL AND NOT ((regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_approved_at, 1, 4) <> '0000') AND try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS BIGINT) AS n_unreadable FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(order_delivered_carrier_date) AS BIGINT) AS n_nulls, CAST(count(DISTINCT order_delivered_carrier_date) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND NOT ((regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_delivered_carrier_date, 1, 4) <> '0000') AND try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS BIGINT) AS n_unreadable FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(order_delivered_customer_date) AS BIGINT) AS n_nulls, CAST(count(DISTINCT order_delivered_customer_date) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND NOT ((regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_delivered_customer_date, 1, 4) <> '0000') AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS BIGINT) AS n_unreadable FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(order_estimated_delivery_date) AS BIGINT) AS n_nulls, CAST(count(DISTINCT order_estimated_delivery_date) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND NOT ((regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_estimated_delivery_date, 1, 4) <> '0000') AND try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS BIGINT) AS n_unreadable FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(customer_id) AS BIGINT) AS n_nulls, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(customer_unique_id) AS BIGINT) AS n_nulls, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(customer_zip_code_prefix) AS BIGINT) AS n_nulls, CAST(count(DISTINCT customer_zip_code_prefix) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(customer_city) AS BIGINT) AS n_nulls, CAST(count(DISTINCT customer_city) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(customer_state) AS BIGINT) AS n_nulls, CAST(count(DISTINCT customer_state) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM shop_customers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(order_id) AS BIGINT) AS n_nulls, CAST(count(DISTINCT order_id) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(order_item_id) AS BIGINT) AS n_nulls, CAST(count(DISTINCT order_item_id) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_id) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_id) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(seller_id) AS BIGINT) AS n_nulls, CAST(count(DISTINCT seller_id) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(shipping_limit_date) AS BIGINT) AS n_nulls, CAST(count(DISTINCT shipping_limit_date) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND NOT ((regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(shipping_limit_date, 1, 4) <> '0000') AND try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS BIGINT) AS n_unreadable FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(price) AS BIGINT) AS n_nulls, CAST(count(DISTINCT price) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE price IS NOT NULL AND NOT regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS n_unreadable FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(freight_value) AS BIGINT) AS n_nulls, CAST(count(DISTINCT freight_value) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE freight_value IS NOT NULL AND NOT regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS n_unreadable FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(order_id) AS BIGINT) AS n_nulls, CAST(count(DISTINCT order_id) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(payment_sequential) AS BIGINT) AS n_nulls, CAST(count(DISTINCT payment_sequential) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(payment_type) AS BIGINT) AS n_nulls, CAST(count(DISTINCT payment_type) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(payment_installments) AS BIGINT) AS n_nulls, CAST(count(DISTINCT payment_installments) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(payment_value) AS BIGINT) AS n_nulls, CAST(count(DISTINCT payment_value) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE payment_value IS NOT NULL AND NOT regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS n_unreadable FROM order_payments
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(geolocation_zip_code_prefix) AS BIGINT) AS n_nulls, CAST(count(DISTINCT geolocation_zip_code_prefix) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(geolocation_lat) AS BIGINT) AS n_nulls, CAST(count(DISTINCT geolocation_lat) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(geolocation_lng) AS BIGINT) AS n_nulls, CAST(count(DISTINCT geolocation_lng) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(geolocation_city) AS BIGINT) AS n_nulls, CAST(count(DISTINCT geolocation_city) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(geolocation_state) AS BIGINT) AS n_nulls, CAST(count(DISTINCT geolocation_state) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM geolocation
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_id) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_id) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_category_name) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_category_name) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_length' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_name_length) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_name_length) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_length' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_description_length) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_description_length) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_photos_qty) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_photos_qty) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_weight_g) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_weight_g) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_length_cm) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_length_cm) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_height_cm) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_height_cm) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_width_cm) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_width_cm) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM products
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_category_name) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_category_name) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(product_category_name_english) AS BIGINT) AS n_nulls, CAST(count(DISTINCT product_category_name_english) AS BIGINT) AS n_distinct, CAST(NULL AS BIGINT) AS n_unreadable FROM category_translation
