SELECT customer_unique_id, order_id,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       order_purchase_timestamp,
       CAST(date_sub('day', lag(order_purchase_timestamp) OVER w, order_purchase_timestamp) AS INTEGER) AS days_since_previous
FROM (SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp
      FROM fact_orders WHERE is_valid_sale AND customer_unique_id IS NOT NULL)
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
