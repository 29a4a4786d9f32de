SELECT * FROM cohort_retention
