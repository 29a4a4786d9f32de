SELECT metric, value FROM (
    SELECT 1 AS k, 'total_sales' AS metric, CAST(total_sales AS DOUBLE) AS value FROM kpi_wide
    UNION ALL SELECT 2, 'total_orders', CAST(total_orders AS DOUBLE) FROM kpi_wide
    UNION ALL SELECT 3, 'unique_customers', CAST(unique_customers AS DOUBLE) FROM kpi_wide
    UNION ALL SELECT 4, 'average_order_value', CAST(average_order_value AS DOUBLE) FROM kpi_wide
    UNION ALL SELECT 5, 'churn_rate', CAST(churn_rate AS DOUBLE) FROM kpi_wide
    UNION ALL SELECT 6, 'avg_clv_historical', CAST(avg_clv_historical AS DOUBLE) FROM kpi_wide
    UNION ALL SELECT 7, 'avg_clv_projected', CAST(avg_clv_projected AS DOUBLE) FROM kpi_wide
    UNION ALL SELECT 8, 'churn_window_days', CAST(churn_window_days AS DOUBLE) FROM kpi_wide
) ORDER BY k
