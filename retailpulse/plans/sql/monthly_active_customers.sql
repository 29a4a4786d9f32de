SELECT printf('%04d-%02d', CAST(m // 12 AS INTEGER), CAST(m % 12 + 1 AS INTEGER)) AS order_year_month,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(count(*) FILTER (WHERE m = c) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE m <> c) AS BIGINT) AS returning_customers
FROM (SELECT p, m, min(m) OVER (PARTITION BY p) AS c FROM (
        SELECT DISTINCT customer_unique_id AS p,
               year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
        FROM fact_orders WHERE is_valid_sale AND customer_unique_id IS NOT NULL))
GROUP BY m
