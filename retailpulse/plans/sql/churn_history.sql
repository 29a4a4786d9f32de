persons_months AS (
    SELECT DISTINCT customer_unique_id AS p, order_purchase_timestamp AS t,
           year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
    FROM fact_orders WHERE is_valid_sale AND customer_unique_id IS NOT NULL
),
month_ends AS (
    SELECT m, make_timestamp(CAST((m + 1) // 12 AS BIGINT), CAST((m + 1) % 12 + 1 AS BIGINT), 1, 0, 0, 0) - INTERVAL 1 SECOND AS s
    FROM (SELECT unnest(generate_series(min(m), max(m))) AS m FROM persons_months)
),
standing AS (
    SELECT e.m, p, date_sub('day', max(t), e.s) > 180 AS churned
    FROM month_ends e JOIN persons_months ON t <= e.s GROUP BY e.m, e.s, p
)
--- select
SELECT printf('%04d-%02d', CAST(n.m // 12 AS INTEGER), CAST(n.m % 12 + 1 AS INTEGER)) AS order_year_month,
       count(*) AS n_customers, count(*) FILTER (n.churned) AS churned_customers,
       round_even(count(*) FILTER (n.churned) / count(*) * 10000, 0) / 10000 AS churn_rate,
       count(*) FILTER (n.churned AND b.churned IS NOT TRUE) AS newly_churned,
       count(*) FILTER (b.churned AND NOT n.churned) AS won_back
FROM standing n LEFT JOIN standing b ON b.p = n.p AND b.m = n.m - 1 GROUP BY n.m
