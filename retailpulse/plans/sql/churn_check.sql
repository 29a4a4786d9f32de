SELECT CAST(count(*) FILTER (WHERE is_churned) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE NOT is_churned) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS total_customers,
       CAST(count(*) FILTER (WHERE is_churned) AS DOUBLE) / NULLIF(count(*), 0) AS churn_rate
FROM dim_customers_rfm
