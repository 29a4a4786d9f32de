link_rows AS (
    SELECT 'orders_to_customers' AS link, customer_id AS k,
           customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) AS hit
    FROM shop_orders WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'items_to_orders', order_id, order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    FROM order_items WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'payments_to_orders', order_id, order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    FROM order_payments WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'items_to_products', product_id, product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    FROM order_items WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'customers_to_geolocation', zip, zip IN (SELECT zip FROM zip_centroids)
    FROM accounts WHERE zip IS NOT NULL
    UNION ALL
    SELECT 'products_to_translation', product_category_name,
           product_category_name IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL)
    FROM products WHERE product_category_name IS NOT NULL
)
--- select
SELECT link, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE NOT hit) AS BIGINT) AS unmatched_rows,
       CAST(count(DISTINCT k) FILTER (WHERE NOT hit) AS BIGINT) AS unmatched_keys
FROM link_rows GROUP BY link
