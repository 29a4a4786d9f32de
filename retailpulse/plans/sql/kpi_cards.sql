SELECT total_sales, churn_rate, average_order_value, unique_customers, avg_clv_historical, avg_clv_projected
FROM kpi_wide
