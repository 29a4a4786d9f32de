SELECT coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS n_orders,
       CAST(sum(coalesce(CASE WHEN regexp_full_match(i.price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(i.price AS DECIMAL(26,10)) END, 0)) AS DECIMAL(18,2)) AS items_value,
       CAST(sum(coalesce(CASE WHEN regexp_full_match(i.freight_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(i.freight_value AS DECIMAL(26,10)) END, 0)) AS DECIMAL(18,2)) AS freight_value
FROM order_items i
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
WHERE i.order_id IN (SELECT order_id FROM fact_orders WHERE is_valid_sale)
GROUP BY 1
