SELECT RFM_segment, CAST(count(*) AS BIGINT) AS n_customers FROM dim_customers_rfm
GROUP BY RFM_segment ORDER BY n_customers DESC, RFM_segment
