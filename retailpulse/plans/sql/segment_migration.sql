SELECT coalesce(b.RFM_segment, 'new') AS segment_before, a.RFM_segment AS segment_after,
       CAST(count(*) AS BIGINT) AS n_customers
FROM dim_customers_rfm a LEFT JOIN snap_dim_customers_rfm b USING (customer_unique_id)
GROUP BY 1, 2
