-- Order-grain definitions shared by the plain-SQL statements of the reports (DuckDB dialect).
clean_orders AS (
    SELECT * FROM (
        SELECT order_id, customer_id, order_status,
            CASE WHEN (regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_purchase_timestamp, 1, 4) <> '0000')
                 THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
            CASE WHEN (regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_approved_at, 1, 4) <> '0000')
                 THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
            CASE WHEN (regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_delivered_carrier_date, 1, 4) <> '0000')
                 THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
            CASE WHEN (regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_delivered_customer_date, 1, 4) <> '0000')
                 THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
            CASE WHEN (regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_estimated_delivery_date, 1, 4) <> '0000')
                 THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
        FROM shop_orders
    ) WHERE order_purchase_timestamp IS NOT NULL
),
zip_centroids AS (
    SELECT CASE WHEN length(geolocation_zip_code_prefix) >= 5 THEN geolocation_zip_code_prefix
                ELSE lpad(geolocation_zip_code_prefix, 5, '0') END AS zip,
           median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
    FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY 1
),
billed AS (
    SELECT order_id,
           sum(coalesce(CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(26,10)) END, 0)
             + coalesce(CASE WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(freight_value AS DECIMAL(26,10)) END, 0)) AS billed_total,
           count(*) AS n_items
    FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
),
paid AS (
    SELECT order_id,
           sum(coalesce(CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(26,10)) END, 0)) AS paid_total,
           count(*) AS n_payments
    FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
),
revenue_components AS (
    SELECT order_id,
           CAST(coalesce(paid_total, 0) AS DECIMAL(18,2)) AS paid_total,
           CAST(coalesce(billed_total, 0) AS DECIMAL(18,2)) AS billed_total,
           CAST(coalesce(n_payments, 0) AS BIGINT) AS n_payments,
           CAST(coalesce(n_items, 0) AS BIGINT) AS n_items
    FROM billed FULL OUTER JOIN paid USING (order_id)
),
order_revenue AS (
    SELECT order_id,
           CAST(CASE WHEN paid_total > 0 THEN paid_total ELSE billed_total END AS DECIMAL(18,2)) AS order_revenue,
           n_items
    FROM revenue_components
),
accounts AS (
    SELECT customer_id, customer_unique_id,
           CASE WHEN length(customer_zip_code_prefix) >= 5 THEN customer_zip_code_prefix
                ELSE lpad(customer_zip_code_prefix, 5, '0') END AS zip,
           customer_city, customer_state
    FROM shop_customers
),
fact_orders AS (
    SELECT o.order_id, o.customer_id, a.customer_unique_id, o.order_status,
           coalesce(o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved'), false) AS is_valid_sale,
           o.order_purchase_timestamp,
           strftime(o.order_purchase_timestamp, '%Y-%m') AS order_year_month,
           CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year,
           CAST(month(o.order_purchase_timestamp) AS INTEGER) AS order_month,
           CAST(coalesce(r.order_revenue, 0) AS DECIMAL(18,2)) AS order_revenue,
           CAST(coalesce(r.n_items, 0) AS BIGINT) AS n_items,
           coalesce(a.customer_city, 'unknown') AS customer_city,
           coalesce(a.customer_state, 'unknown') AS customer_state,
           CAST(z.lat AS DOUBLE) AS lat, CAST(z.lng AS DOUBLE) AS lng
    FROM clean_orders o
    LEFT JOIN accounts a ON o.customer_id = a.customer_id
    LEFT JOIN order_revenue r ON o.order_id = r.order_id
    LEFT JOIN zip_centroids z ON a.zip = z.zip
)
