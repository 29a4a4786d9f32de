SELECT customer_unique_id, frequency, monetary, recency_days, RFM_score, RFM_segment,
       is_churned, CLV_historical, CLV_projected FROM dim_customers_rfm
