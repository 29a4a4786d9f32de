held AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE order_id IN (SELECT order_id FROM fact_orders WHERE is_valid_sale) AND product_id IS NOT NULL
),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
--- select
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_together,
       any_value(x.n) AS n_a, any_value(y.n) AS n_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY 1, 2
