g AS (
    SELECT *, CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DOUBLE) END AS v
    FROM (SELECT *, count(*) AS copies FROM order_payments GROUP BY ALL)
),
marks AS (
    SELECT order_id, payment_sequential, payment_type, payment_value, 'bad_value' AS reason, copies AS n FROM g WHERE v IS NULL
    UNION ALL
    SELECT order_id, payment_sequential, payment_type, payment_value, 'non_positive_value', copies FROM g WHERE v <= 0
    UNION ALL
    SELECT order_id, payment_sequential, payment_type, payment_value, 'unknown_type', copies FROM g
    WHERE NOT coalesce(payment_type IN ('credit_card', 'boleto', 'debit_card', 'voucher'), false)
    UNION ALL
    SELECT order_id, payment_sequential, payment_type, payment_value, 'unknown_order', copies FROM g
    WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = g.order_id)
    UNION ALL
    SELECT order_id, payment_sequential, payment_type, payment_value, 'repeated_row', copies - 1 FROM g WHERE copies > 1
)
--- select
SELECT order_id, payment_sequential, payment_type, payment_value, reason
FROM marks, range(0, n) r(i)
