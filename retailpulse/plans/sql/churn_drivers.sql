persons_orders AS (
    SELECT customer_unique_id AS p, order_id, t, row_number() OVER w AS nth, lead(t) OVER w AS next_t
    FROM (SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp AS t
          FROM fact_orders WHERE is_valid_sale AND customer_unique_id IS NOT NULL)
    WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t, order_id)
),
firsts AS (
    SELECT p, order_id, coalesce(date_sub('day', t, next_t) <= 180, false) AS returned, customer_state
    FROM persons_orders JOIN customer_metrics ON p = customer_unique_id
    WHERE nth = 1 AND date_sub('day', t, (SELECT max(order_purchase_timestamp) FROM sales)) > 180
),
traits AS (
    SELECT DISTINCT p, returned, 'region' AS driver, customer_state AS value FROM firsts
    UNION ALL
    SELECT DISTINCT p, returned, 'payment_type', coalesce(payment_type, 'none') FROM firsts LEFT JOIN order_payments USING (order_id)
    UNION ALL
    SELECT DISTINCT p, returned, 'category',
           CASE WHEN i.order_id IS NULL THEN 'none' ELSE coalesce(product_category_name_english, product_category_name, 'unknown') END
    FROM firsts LEFT JOIN order_items i USING (order_id) LEFT JOIN products USING (product_id)
    LEFT JOIN category_translation USING (product_category_name)
    UNION ALL
    SELECT DISTINCT p, returned, 'delivery',
           CASE WHEN order_status <> 'delivered' OR order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN 'unknown'
                WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) THEN 'late' ELSE 'on_time' END
    FROM firsts JOIN clean_orders USING (order_id)
)
--- select
SELECT driver, value, count(*) AS n_customers, count(*) FILTER (returned) AS n_returned, count(*) FILTER (returned) / count(*) AS return_rate
FROM traits GROUP BY driver, value
