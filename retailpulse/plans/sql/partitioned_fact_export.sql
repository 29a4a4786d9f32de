SELECT order_year_month, CAST(count(*) AS BIGINT) AS rows_written
FROM fact_orders GROUP BY order_year_month
