pm AS (
    SELECT DISTINCT customer_unique_id AS p,
           year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
    FROM fact_orders WHERE is_valid_sale AND customer_unique_id IS NOT NULL
),
pc AS (SELECT p, m, min(m) OVER (PARTITION BY p) AS c FROM pm),
sizes AS (SELECT c, count(DISTINCT p) AS size FROM pc GROUP BY c),
firsts AS (SELECT p, c, min(m) - c AS fr FROM pc WHERE m > c GROUP BY p, c)
--- select
SELECT printf('%04d-%02d', CAST(g.c // 12 AS INTEGER), CAST(g.c % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(g.k AS INTEGER) AS cohort_index,
       CAST((SELECT count(*) FROM firsts f WHERE f.c = g.c AND f.fr <= g.k) AS BIGINT) AS n_retained,
       CAST(g.size AS BIGINT) AS cohort_size,
       round_even((SELECT count(*) FROM firsts f WHERE f.c = g.c AND f.fr <= g.k) / g.size * 10000, 0) / 10000 AS cumulative_rate
FROM (SELECT c, size, unnest(range(1, (SELECT max(c) FROM sizes) - c + 1)) AS k FROM sizes) g
