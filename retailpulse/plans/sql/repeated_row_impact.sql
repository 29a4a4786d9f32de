once_billed AS (
    SELECT order_id, sum(coalesce(CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(26,10)) END, 0)
                       + coalesce(CASE WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(freight_value AS DECIMAL(26,10)) END, 0)) AS billed
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
),
once_paid AS (
    SELECT order_id, sum(coalesce(CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(26,10)) END, 0)) AS paid
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
),
valid_once AS (
    SELECT f.order_id, f.order_year_month, f.order_revenue,
           CAST(CASE WHEN p.paid > 0 THEN p.paid ELSE coalesce(b.billed, 0) END AS DECIMAL(18,2)) AS net
    FROM (SELECT DISTINCT order_id, order_year_month, order_revenue FROM fact_orders WHERE is_valid_sale) f
    LEFT JOIN once_billed b USING (order_id) LEFT JOIN once_paid p USING (order_id)
),
sums AS (SELECT order_year_month, sum(order_revenue) AS once_sales, sum(net) AS net FROM valid_once GROUP BY 1)
--- select
SELECT order_year_month, CAST(reported AS DECIMAL(18,2)) AS reported_sales,
       CAST(reported - once_sales AS DECIMAL(18,2)) AS from_orders,
       CAST(once_sales - net AS DECIMAL(18,2)) AS from_amounts, CAST(net AS DECIMAL(18,2)) AS net_sales
FROM sums JOIN (SELECT order_year_month, sum(order_revenue) AS reported FROM fact_orders WHERE is_valid_sale GROUP BY 1) USING (order_year_month)
