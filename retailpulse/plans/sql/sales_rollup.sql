SELECT CASE WHEN grouping(customer_state, order_year_month) = 0 THEN 'state_month'
            WHEN grouping(customer_state, order_year_month) = 1 THEN 'state' ELSE 'all' END AS level,
       customer_state, order_year_month,
       CAST(sum(order_revenue) AS DECIMAL(18,2)) AS total_sales,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
FROM fact_orders WHERE is_valid_sale GROUP BY ROLLUP (customer_state, order_year_month)
