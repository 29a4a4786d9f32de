SELECT 'shop_orders' AS table_name, CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS n_removed
UNION ALL
SELECT 'shop_customers' AS table_name, CAST((SELECT count(*) FROM shop_customers) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS n_removed
UNION ALL
SELECT 'order_items' AS table_name, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS n_removed
UNION ALL
SELECT 'order_payments' AS table_name, CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS n_removed
UNION ALL
SELECT 'geolocation' AS table_name, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS n_removed
UNION ALL
SELECT 'products' AS table_name, CAST((SELECT count(*) FROM products) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS n_removed
UNION ALL
SELECT 'category_translation' AS table_name, CAST((SELECT count(*) FROM category_translation) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS BIGINT) AS n_removed
