SELECT order_year_month, total_sales, total_orders, unique_customers FROM monthly_sales
