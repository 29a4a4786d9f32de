-- Person-grain definitions; {p} prefixes the names, {sales_filter} and {snapshot} fix the snapshot.
{p}sales AS (
    SELECT * FROM fact_orders WHERE is_valid_sale AND ({sales_filter})
),
{p}home AS (
    SELECT customer_unique_id, customer_state, customer_city FROM (
        SELECT customer_unique_id, customer_state, customer_city,
               row_number() OVER (PARTITION BY customer_unique_id
                                  ORDER BY order_purchase_timestamp, order_id, customer_state, customer_city) AS rn
        FROM {p}sales WHERE customer_unique_id IS NOT NULL
    ) WHERE rn = 1
),
{p}customer_metrics AS (
    SELECT g.customer_unique_id, g.first_purchase_date, g.last_purchase_date, g.frequency, g.monetary,
           h.customer_state, h.customer_city,
           CAST(date_sub('day', g.last_purchase_date, ({snapshot})) AS INTEGER) AS recency_days,
           CAST(date_sub('day', g.first_purchase_date, g.last_purchase_date) AS INTEGER) AS tenure_days,
           round_even(CAST(g.monetary AS DOUBLE) / CAST(g.frequency AS DOUBLE) * 100, 0) / 100 AS avg_order_value
    FROM (
        SELECT customer_unique_id,
               min(order_purchase_timestamp) AS first_purchase_date,
               max(order_purchase_timestamp) AS last_purchase_date,
               CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
               CAST(sum(order_revenue) AS DECIMAL(18,2)) AS monetary
        FROM {p}sales WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
    ) g JOIN {p}home h USING (customer_unique_id)
),
{p}ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY recency_days, customer_unique_id) AS r_r,
           row_number() OVER (ORDER BY frequency, customer_unique_id) AS r_f,
           row_number() OVER (ORDER BY monetary, customer_unique_id) AS r_m,
           count(*) OVER () AS n
    FROM {p}customer_metrics
),
{p}rfm_scores AS (
    SELECT customer_unique_id, first_purchase_date, last_purchase_date, frequency, monetary,
           customer_state, customer_city, recency_days, tenure_days, avg_order_value,
           CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (r_r - 1) + n - 2) // (n - 1)) END AS INTEGER) AS R_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (r_f - 1) + n - 2) // (n - 1)) END AS INTEGER) AS F_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (r_m - 1) + n - 2) // (n - 1)) END AS INTEGER) AS M_score
    FROM {p}ranked
),
{p}dim_customers_rfm AS (
    SELECT customer_unique_id, first_purchase_date, last_purchase_date, frequency, monetary,
           customer_state, customer_city, recency_days, tenure_days, avg_order_value,
           R_score, F_score, M_score,
           CAST(R_score AS VARCHAR) || CAST(F_score AS VARCHAR) || CAST(M_score AS VARCHAR) AS RFM_score,
           CASE WHEN R_score >= 4 AND F_score >= 4 AND M_score >= 4 THEN 'Champions'
                WHEN R_score >= 3 AND F_score >= 3 AND M_score >= 3 THEN 'Loyal Customers'
                WHEN R_score >= 4 AND F_score <= 2 THEN 'New / Promising'
                WHEN R_score <= 2 AND F_score >= 4 AND M_score >= 4 THEN 'At Risk (High Value)'
                WHEN R_score <= 2 AND F_score >= 3 THEN 'At Risk'
                WHEN R_score <= 2 AND F_score <= 2 AND M_score <= 2 THEN 'Lost / Hibernating'
                ELSE 'Needs Attention' END AS RFM_segment,
           recency_days > 180 AS is_churned,
           round_even(CAST(monetary AS DOUBLE) * 100, 0) / 100 AS CLV_historical,
           CASE WHEN recency_days > 180 THEN 0.0
                ELSE round_even(
                    (CAST(monetary AS DOUBLE) / CAST(frequency AS DOUBLE))
                    * (CAST(frequency AS DOUBLE) / greatest(CAST(tenure_days AS DOUBLE) / CAST(365.25 AS DOUBLE), 1.0))
                    * 2.0 * 100, 0) / 100 END AS CLV_projected
    FROM {p}rfm_scores
)
