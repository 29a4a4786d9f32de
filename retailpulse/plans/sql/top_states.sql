SELECT customer_state, total_sales FROM geo_sales ORDER BY total_sales DESC, customer_state LIMIT 10
