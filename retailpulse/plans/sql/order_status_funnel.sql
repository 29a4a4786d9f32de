SELECT order_status, bool_or(is_valid_sale) AS is_valid_sale,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(sum(order_revenue) AS DECIMAL(18,2)) AS revenue
FROM fact_orders GROUP BY order_status
