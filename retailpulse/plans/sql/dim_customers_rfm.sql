SELECT * FROM dim_customers_rfm
