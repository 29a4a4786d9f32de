g AS (
    SELECT *, CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END AS p,
              CASE WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(freight_value AS DOUBLE) END AS f
    FROM (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL)
),
marks AS (
    SELECT order_id, order_item_id, price, freight_value, 'bad_price' AS reason, copies AS n FROM g WHERE p IS NULL
    UNION ALL
    SELECT order_id, order_item_id, price, freight_value, 'bad_freight', copies FROM g WHERE f IS NULL
    UNION ALL
    SELECT order_id, order_item_id, price, freight_value, 'negative_amount', copies FROM g WHERE p < 0 OR f < 0
    UNION ALL
    SELECT order_id, order_item_id, price, freight_value, 'unknown_order', copies FROM g
    WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = g.order_id)
    UNION ALL
    SELECT order_id, order_item_id, price, freight_value, 'repeated_row', copies - 1 FROM g WHERE copies > 1
)
--- select
SELECT order_id, order_item_id, price, freight_value, reason
FROM marks, range(0, n) r(i)
