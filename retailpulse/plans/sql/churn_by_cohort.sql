SELECT strftime(first_purchase_date, '%Y-%m') AS cohort_month,
       CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE is_churned) AS BIGINT) AS churned_customers,
       round_even(count(*) FILTER (WHERE is_churned) / count(*) * 10000, 0) / 10000 AS churn_rate
FROM dim_customers_rfm GROUP BY 1
