arrived AS (
    SELECT order_id, strftime(min(try_strptime(arrived_at, '%Y-%m-%d %H:%M:%S')), '%Y-%m') AS arrived
    FROM order_arrivals
    WHERE regexp_full_match(arrived_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(arrived_at, 1, 4) <> '0000'
    GROUP BY order_id
),
arrivals_by_month AS (
    SELECT order_year_month, greatest(order_year_month, coalesce(arrived, order_year_month)) AS known_month,
           count(DISTINCT order_id) AS new_orders, CAST(sum(order_revenue) AS DECIMAL(18,2)) AS new_sales
    FROM fact_orders LEFT JOIN arrived USING (order_id) WHERE is_valid_sale GROUP BY 1, 2
)
--- select
SELECT order_year_month, known_month, CAST(row_number() OVER w AS INTEGER) AS version, new_orders, new_sales,
       CAST(sum(new_sales) OVER w AS DECIMAL(18,2)) AS total_sales
FROM arrivals_by_month WINDOW w AS (PARTITION BY order_year_month ORDER BY known_month)
