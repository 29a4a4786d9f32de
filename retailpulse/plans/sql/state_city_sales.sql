SELECT customer_state,
       lower(regexp_replace(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS city,
       CAST(sum(order_revenue) AS DECIMAL(18,2)) AS total_sales,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS unique_customers
FROM fact_orders WHERE is_valid_sale GROUP BY 1, 2
