SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, '' AS missing_columns FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, '' AS missing_columns FROM shop_customers
UNION ALL
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, '' AS missing_columns FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, '' AS missing_columns FROM order_payments
UNION ALL
SELECT 'geolocation' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, '' AS missing_columns FROM geolocation
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, '' AS missing_columns FROM products
UNION ALL
SELECT 'category_translation' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, '' AS missing_columns FROM category_translation
