SELECT customer_unique_id, R_score, F_score, M_score, RFM_segment FROM dim_customers_rfm
