SELECT customer_unique_id, last_purchase_date, recency_days, is_churned FROM dim_customers_rfm
