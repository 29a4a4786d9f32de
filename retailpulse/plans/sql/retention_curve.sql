SELECT CAST(k AS INTEGER) AS cohort_index,
       CAST(coalesce((SELECT sum(n_customers) FROM cohort_retention r WHERE r.cohort_index = k), 0) AS BIGINT) AS active_customers,
       CAST(coalesce((SELECT sum(cohort_size) FROM (SELECT DISTINCT cohort_month, cohort_size FROM cohort_retention) s
                      WHERE CAST(substr(s.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(s.cohort_month, 6, 2) AS INTEGER) + k
                            <= (SELECT max(CAST(substr(cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(cohort_month, 6, 2) AS INTEGER)) FROM cohort_retention)), 0) AS BIGINT) AS eligible_customers,
       CAST(coalesce((SELECT sum(n_customers) FROM cohort_retention r WHERE r.cohort_index = k), 0) AS DOUBLE)
         / NULLIF(CAST(coalesce((SELECT sum(cohort_size) FROM (SELECT DISTINCT cohort_month, cohort_size FROM cohort_retention) s
                      WHERE CAST(substr(s.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(s.cohort_month, 6, 2) AS INTEGER) + k
                            <= (SELECT max(CAST(substr(cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(cohort_month, 6, 2) AS INTEGER)) FROM cohort_retention)), 0) AS DOUBLE), 0) AS retention_rate
FROM range(0, (SELECT max(cohort_index) + 1 FROM cohort_retention)) t(k)
