SELECT RFM_segment, CAST(count(*) AS BIGINT) AS n_customers,
       CAST(sum(CAST(CLV_historical AS DECIMAL(18,2))) AS DOUBLE) AS clv_historical_total,
       CAST(sum(CAST(CLV_historical AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS clv_historical_mean,
       CAST(sum(CAST(CLV_projected AS DECIMAL(18,2))) AS DOUBLE) AS clv_projected_total,
       CAST(sum(CAST(CLV_projected AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS clv_projected_mean,
       CAST(sum(CAST(CLV_historical AS DECIMAL(18,2))) AS DOUBLE)
         / NULLIF(CAST((SELECT sum(CAST(CLV_historical AS DECIMAL(18,2))) FROM dim_customers_rfm) AS DOUBLE), 0) AS clv_share
FROM dim_customers_rfm GROUP BY RFM_segment
