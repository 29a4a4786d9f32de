-- Cohort, region and KPI definitions built on the order and person definitions.
cohort_cells AS (
    SELECT c, m - c AS idx, count(*) AS n FROM (
        SELECT p, m, min(m) OVER (PARTITION BY p) AS c FROM (
            SELECT DISTINCT customer_unique_id AS p,
                   year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
            FROM fact_orders WHERE is_valid_sale AND customer_unique_id IS NOT NULL
        )
    ) GROUP BY ALL
),
cohort_retention AS (
    SELECT printf('%04d-%02d', CAST(c // 12 AS INTEGER), CAST(c % 12 + 1 AS INTEGER)) AS cohort_month,
           CAST(idx AS INTEGER) AS cohort_index,
           CAST(n AS BIGINT) AS n_customers,
           CAST(size AS BIGINT) AS cohort_size,
           round_even(n / size * 10000, 0) / 10000 AS retention_rate
    FROM (SELECT *, max(CASE WHEN idx = 0 THEN n END) OVER (PARTITION BY c) AS size FROM cohort_cells)
),
geo_sales AS (
    SELECT g.customer_state, g.total_sales, g.total_orders, g.unique_customers, g.avg_lat, g.avg_lng,
           round_even(CAST(g.total_sales AS DOUBLE) / CAST(g.total_orders AS DOUBLE) * 100, 0) / 100 AS avg_order_value,
           ch.churn_rate
    FROM (
        SELECT customer_state,
               CAST(sum(order_revenue) AS DECIMAL(18,2)) AS total_sales,
               CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
               CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS unique_customers,
               CAST(median(lat) AS DOUBLE) AS avg_lat, CAST(median(lng) AS DOUBLE) AS avg_lng
        FROM fact_orders WHERE is_valid_sale GROUP BY customer_state
    ) g LEFT JOIN (
        SELECT customer_state,
               round_even(count(*) FILTER (WHERE is_churned) / count(*) * 10000, 0) / 10000 AS churn_rate
        FROM dim_customers_rfm GROUP BY customer_state
    ) ch USING (customer_state)
),
monthly_sales AS (
    SELECT order_year_month,
           CAST(sum(order_revenue) AS DECIMAL(18,2)) AS total_sales,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS unique_customers,
           round_even(CAST(sum(order_revenue) AS DOUBLE) / CAST(count(DISTINCT order_id) AS DOUBLE) * 100, 0) / 100 AS avg_order_value
    FROM fact_orders WHERE is_valid_sale GROUP BY order_year_month
),
kpi_wide AS (
    SELECT round_even(CAST(s.total AS DOUBLE) * 100, 0) / 100 AS total_sales,
           CAST(s.orders AS BIGINT) AS total_orders,
           CAST(s.persons AS BIGINT) AS unique_customers,
           round_even(CAST(s.total AS DOUBLE) / CAST(s.orders AS DOUBLE) * 100, 0) / 100 AS average_order_value,
           round_even(c.churned / c.n * 10000, 0) / 10000 AS churn_rate,
           round_even(CAST(c.clv_h AS DOUBLE) / c.n * 100, 0) / 100 AS avg_clv_historical,
           round_even(CAST(c.clv_p AS DOUBLE) / c.n * 100, 0) / 100 AS avg_clv_projected,
           180 AS churn_window_days
    FROM (SELECT sum(order_revenue) AS total, count(DISTINCT order_id) AS orders,
                 count(DISTINCT customer_unique_id) AS persons
          FROM fact_orders WHERE is_valid_sale) s,
         (SELECT count(*) AS n, count(*) FILTER (WHERE is_churned) AS churned,
                 sum(CAST(CLV_historical AS DECIMAL(18,2))) AS clv_h,
                 sum(CAST(CLV_projected AS DECIMAL(18,2))) AS clv_p
          FROM dim_customers_rfm) c
)
