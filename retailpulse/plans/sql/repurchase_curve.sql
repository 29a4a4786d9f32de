spells AS (
    SELECT order_purchase_timestamp AS bought, lead(order_purchase_timestamp) OVER w AS again
    FROM (SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp
          FROM fact_orders WHERE is_valid_sale AND customer_unique_id IS NOT NULL)
    WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
),
lengths AS (
    SELECT CAST(date_sub('day', bought, coalesce(again, (SELECT max(order_purchase_timestamp) FROM sales))) AS INTEGER) AS days,
           count(again) AS n_returned, count(*) - count(again) AS n_open
    FROM spells GROUP BY 1
),
risks AS (
    SELECT *, CAST(sum(n_returned + n_open) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk FROM lengths
)
--- select
SELECT days, at_risk, n_returned, n_open,
       product(1 - n_returned / at_risk) OVER (ORDER BY days) AS still_away
FROM risks
