SELECT 'segment_counts' AS table_name, CAST((SELECT count(DISTINCT RFM_segment) FROM dim_customers_rfm) AS BIGINT) AS row_count
UNION ALL SELECT 'top_states', CAST(least(10, (SELECT count(*) FROM geo_sales)) AS BIGINT)
UNION ALL SELECT 'churn_check', CAST(1 AS BIGINT)
UNION ALL SELECT 'kpi_cards', CAST(1 AS BIGINT)
UNION ALL SELECT 'recency_frequency', CAST((SELECT count(*) FROM (SELECT DISTINCT recency_days, frequency FROM dim_customers_rfm)) AS BIGINT)
UNION ALL SELECT 'segment_clv', CAST((SELECT count(DISTINCT RFM_segment) FROM dim_customers_rfm) AS BIGINT)
UNION ALL SELECT 'cohort_matrix', CAST((SELECT count(DISTINCT cohort_month) FROM cohort_retention) AS BIGINT)
UNION ALL SELECT 'retention_curve', CAST((SELECT max(cohort_index) + 1 FROM cohort_retention) AS BIGINT)
UNION ALL SELECT 'top_customers', CAST(least(10, (SELECT count(*) FROM dim_customers_rfm)) AS BIGINT)
UNION ALL SELECT 'monthly_sales', CAST((SELECT count(*) FROM monthly_sales) AS BIGINT)
