SELECT 'fact_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM fact_orders
UNION ALL
SELECT 'dim_customers_rfm' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM dim_customers_rfm
UNION ALL
SELECT 'cohort_table' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM cohort_retention
UNION ALL
SELECT 'geo_sales' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM geo_sales
UNION ALL
SELECT 'kpi_summary' AS table_name, CAST(8 AS BIGINT) AS rows_written
