SELECT * FROM geo_sales ORDER BY total_sales DESC, customer_state
