g AS (SELECT *, count(*) AS copies FROM shop_orders GROUP BY ALL),
marks AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, 'bad_purchase_time' AS reason, copies AS n FROM g
    WHERE order_purchase_timestamp IS NULL
       OR NOT (regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_purchase_timestamp, 1, 4) <> '0000')
       OR try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL
    UNION ALL
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, 'unknown_status', copies FROM g
    WHERE NOT coalesce(order_status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'), false)
    UNION ALL
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, 'unknown_customer', copies FROM g
    WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = g.customer_id)
    UNION ALL
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, 'repeated_row', copies - 1 FROM g WHERE copies > 1
)
--- select
SELECT order_id, customer_id, order_status, order_purchase_timestamp, reason
FROM marks, range(0, n) r(i)
