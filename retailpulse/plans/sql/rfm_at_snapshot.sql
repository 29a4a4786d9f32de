SELECT customer_unique_id, frequency, monetary, recency_days, tenure_days,
       R_score, F_score, M_score, RFM_segment, is_churned, CLV_projected
FROM snap_dim_customers_rfm
