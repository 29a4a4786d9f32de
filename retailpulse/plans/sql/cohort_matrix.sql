SELECT cohort_month, cohort_size, max(CASE WHEN cohort_index = 0 THEN retention_rate END) AS m0, max(CASE WHEN cohort_index = 1 THEN retention_rate END) AS m1, max(CASE WHEN cohort_index = 2 THEN retention_rate END) AS m2, max(CASE WHEN cohort_index = 3 THEN retention_rate END) AS m3, max(CASE WHEN cohort_index = 4 THEN retention_rate END) AS m4, max(CASE WHEN cohort_index = 5 THEN retention_rate END) AS m5, max(CASE WHEN cohort_index = 6 THEN retention_rate END) AS m6, max(CASE WHEN cohort_index = 7 THEN retention_rate END) AS m7, max(CASE WHEN cohort_index = 8 THEN retention_rate END) AS m8, max(CASE WHEN cohort_index = 9 THEN retention_rate END) AS m9, max(CASE WHEN cohort_index = 10 THEN retention_rate END) AS m10, max(CASE WHEN cohort_index = 11 THEN retention_rate END) AS m11, max(CASE WHEN cohort_index = 12 THEN retention_rate END) AS m12, max(CASE WHEN cohort_index = 13 THEN retention_rate END) AS m13, max(CASE WHEN cohort_index = 14 THEN retention_rate END) AS m14, max(CASE WHEN cohort_index = 15 THEN retention_rate END) AS m15, max(CASE WHEN cohort_index = 16 THEN retention_rate END) AS m16, max(CASE WHEN cohort_index = 17 THEN retention_rate END) AS m17, max(CASE WHEN cohort_index = 18 THEN retention_rate END) AS m18, max(CASE WHEN cohort_index = 19 THEN retention_rate END) AS m19, max(CASE WHEN cohort_index = 20 THEN retention_rate END) AS m20, max(CASE WHEN cohort_index = 21 THEN retention_rate END) AS m21, max(CASE WHEN cohort_index = 22 THEN retention_rate END) AS m22, max(CASE WHEN cohort_index = 23 THEN retention_rate END) AS m23, max(CASE WHEN cohort_index = 24 THEN retention_rate END) AS m24, max(CASE WHEN cohort_index = 25 THEN retention_rate END) AS m25
FROM cohort_retention GROUP BY cohort_month, cohort_size
