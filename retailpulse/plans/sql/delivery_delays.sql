delivered AS (
    SELECT order_id, coalesce(customer_state, 'unknown') AS customer_state,
           min(struct_pack(bought := order_purchase_timestamp, came := order_delivered_customer_date,
                           promised := order_estimated_delivery_date)) AS o
    FROM clean_orders LEFT JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
),
timed AS (
    SELECT customer_state, strftime(o.bought, '%Y-%m') AS order_year_month,
           o.came IS NOT NULL AND o.promised IS NOT NULL AS timed,
           floor(epoch(o.came - o.bought) / 86400) AS taken,
           floor(epoch(o.promised - o.bought) / 86400) AS promised,
           CAST(o.came AS DATE) > CAST(o.promised AS DATE) AS late
    FROM delivered
)
--- select
SELECT customer_state, order_year_month, count(*) AS n_orders, count(*) FILTER (timed) AS n_timed,
       avg(taken) FILTER (timed) AS avg_delivery_days, avg(promised) FILTER (timed) AS avg_promised_days,
       count(*) FILTER (timed AND late) AS n_late,
       count(*) FILTER (timed AND late) / nullif(count(*) FILTER (timed), 0) AS late_share
FROM timed GROUP BY customer_state, order_year_month
