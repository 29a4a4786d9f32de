SELECT region AS customer_state, CAST(count(*) AS BIGINT) AS n_accounts,
       CAST(count(*) FILTER (WHERE mapped) AS BIGINT) AS mapped_accounts,
       CAST(count(*) FILTER (WHERE NOT mapped) AS BIGINT) AS unmapped_accounts,
       count(*) FILTER (WHERE mapped) / count(*) AS coverage
FROM (SELECT a.customer_id, coalesce(a.customer_state, 'unknown') AS region, bool_or(z.zip IS NOT NULL) AS mapped
      FROM accounts a LEFT JOIN zip_centroids z ON a.zip = z.zip GROUP BY 1, 2)
GROUP BY region
