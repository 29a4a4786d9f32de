SELECT customer_unique_id, recency_days, frequency, monetary, R_score, F_score, M_score, RFM_score
FROM dim_customers_rfm
