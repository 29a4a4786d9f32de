g AS (SELECT *, count(*) AS copies FROM shop_customers GROUP BY ALL),
v AS (SELECT g.*, count(*) OVER (PARTITION BY customer_id) AS variants FROM g),
marks AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, 'missing_zip' AS reason, copies AS n FROM v
    WHERE customer_zip_code_prefix IS NULL
    UNION ALL
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, 'malformed_zip', copies FROM v
    WHERE customer_zip_code_prefix IS NOT NULL
      AND NOT regexp_full_match(CASE WHEN length(customer_zip_code_prefix) >= 5 THEN customer_zip_code_prefix
                                     ELSE lpad(customer_zip_code_prefix, 5, '0') END, '[0-9]{5}')
    UNION ALL
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, 'missing_city', copies FROM v
    WHERE customer_city IS NULL OR regexp_replace(customer_city, '\s', '', 'g') = ''
    UNION ALL
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, 'missing_state', copies FROM v
    WHERE customer_state IS NULL
    UNION ALL
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, 'conflicting_account', copies FROM v
    WHERE variants > 1
    UNION ALL
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, 'repeated_row', copies - 1 FROM v WHERE copies > 1
)
--- select
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, reason
FROM marks, range(0, n) r(i)
