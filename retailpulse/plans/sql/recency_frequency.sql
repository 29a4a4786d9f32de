SELECT recency_days, frequency, CAST(count(*) AS BIGINT) AS n_customers
FROM dim_customers_rfm GROUP BY recency_days, frequency
