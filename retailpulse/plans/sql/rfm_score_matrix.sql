SELECT R_score, F_score, M_score, RFM_segment, CAST(count(*) AS BIGINT) AS n_customers
FROM dim_customers_rfm GROUP BY ALL
