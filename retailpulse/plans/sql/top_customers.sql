SELECT CAST(row_number() OVER (ORDER BY CLV_historical DESC, customer_unique_id) AS INTEGER) AS rank,
       customer_unique_id, CLV_historical, CLV_projected, RFM_segment, customer_state
FROM dim_customers_rfm ORDER BY CLV_historical DESC, customer_unique_id LIMIT 10
