known AS (SELECT * FROM zip_centroids WHERE regexp_full_match(zip, '[0-9]{5}')),
wanted AS (
    SELECT zip, count(DISTINCT customer_id) AS n_accounts FROM accounts
    WHERE regexp_full_match(zip, '[0-9]{5}') AND zip NOT IN (SELECT zip FROM known) GROUP BY zip
)
--- select
SELECT w.zip, any_value(w.n_accounts) AS n_accounts,
       arg_min(k.zip, (abs(CAST(w.zip AS INT) - CAST(k.zip AS INT)), k.zip)) AS nearest_zip,
       min(abs(CAST(w.zip AS INT) - CAST(k.zip AS INT))) AS zip_gap,
       arg_min(k.lat, (abs(CAST(w.zip AS INT) - CAST(k.zip AS INT)), k.zip)) AS lat,
       arg_min(k.lng, (abs(CAST(w.zip AS INT) - CAST(k.zip AS INT)), k.zip)) AS lng
FROM wanted w LEFT JOIN known k ON true
GROUP BY w.zip
