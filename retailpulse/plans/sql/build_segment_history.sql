persons_rows AS (
    SELECT customer_unique_id AS p, order_id, order_revenue, order_purchase_timestamp AS t,
           year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
    FROM fact_orders WHERE is_valid_sale AND customer_unique_id IS NOT NULL
),
month_ends AS (
    SELECT m, make_timestamp(CAST((m + 1) // 12 AS BIGINT), CAST((m + 1) % 12 + 1 AS BIGINT), 1, 0, 0, 0) - INTERVAL 1 SECOND AS s
    FROM (SELECT unnest(generate_series(min(m), max(m))) AS m FROM persons_rows)
),
month_metrics AS (
    SELECT e.m, p, date_sub('day', max(t), e.s) AS recency, count(DISTINCT order_id) AS frequency, sum(order_revenue) AS monetary
    FROM month_ends e JOIN persons_rows ON t <= e.s GROUP BY e.m, e.s, p
),
month_ranks AS (
    SELECT m, p, count(*) OVER (PARTITION BY m) AS n,
           row_number() OVER (PARTITION BY m ORDER BY recency, p) AS r,
           row_number() OVER (PARTITION BY m ORDER BY frequency, p) AS f,
           row_number() OVER (PARTITION BY m ORDER BY monetary, p) AS v
    FROM month_metrics
),
month_scores AS (
    SELECT m, p, 6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (r - 1) + n - 2) // (n - 1)) END AS r,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (f - 1) + n - 2) // (n - 1)) END AS f,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (v - 1) + n - 2) // (n - 1)) END AS v
    FROM month_ranks
),
month_segments AS (
    SELECT m, p,
           CASE WHEN r >= 4 AND f >= 4 AND v >= 4 THEN 'Champions'
                WHEN r >= 3 AND f >= 3 AND v >= 3 THEN 'Loyal Customers'
                WHEN r >= 4 AND f <= 2 THEN 'New / Promising'
                WHEN r <= 2 AND f >= 4 AND v >= 4 THEN 'At Risk (High Value)'
                WHEN r <= 2 AND f >= 3 THEN 'At Risk'
                WHEN r <= 2 AND f <= 2 AND v <= 2 THEN 'Lost / Hibernating'
                ELSE 'Needs Attention' END AS segment
    FROM month_scores
),
runs AS (
    SELECT p, segment, min(m) AS a, max(m) AS b FROM (
        SELECT *, m - row_number() OVER (PARTITION BY p, segment ORDER BY m) AS run FROM month_segments
    ) GROUP BY p, segment, run
)
--- select
SELECT p AS customer_unique_id, segment AS RFM_segment,
       printf('%04d-%02d', CAST(a // 12 AS INTEGER), CAST(a % 12 + 1 AS INTEGER)) AS valid_from,
       CASE WHEN b < (SELECT max(m) FROM month_ends)
            THEN printf('%04d-%02d', CAST(b // 12 AS INTEGER), CAST(b % 12 + 1 AS INTEGER)) END AS valid_to
FROM runs
