SELECT total_sales, total_orders, unique_customers, average_order_value FROM kpi_wide
