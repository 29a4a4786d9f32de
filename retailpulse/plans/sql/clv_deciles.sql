SELECT CAST(decile AS INTEGER) AS decile, CAST(count(*) AS BIGINT) AS n_customers,
       min(CLV_historical) AS min_clv, max(CLV_historical) AS max_clv,
       CAST(sum(CAST(CLV_historical AS DECIMAL(18,2))) AS DOUBLE) AS total_clv,
       CAST(sum(CAST(CLV_historical AS DECIMAL(18,2))) AS DOUBLE)
         / NULLIF(CAST((SELECT sum(CAST(CLV_historical AS DECIMAL(18,2))) FROM dim_customers_rfm) AS DOUBLE), 0) AS clv_share
FROM (SELECT CLV_historical,
             CASE WHEN n = 1 THEN 1 ELSE greatest(1, (10 * (r - 1) + n - 2) // (n - 1)) END AS decile
      FROM (SELECT CLV_historical, row_number() OVER (ORDER BY CLV_historical, customer_unique_id) AS r,
                   count(*) OVER () AS n FROM dim_customers_rfm))
GROUP BY decile
