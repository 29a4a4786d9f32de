SELECT customer_unique_id, CLV_historical, CLV_projected FROM dim_customers_rfm
