SELECT order_id, customer_id, customer_unique_id, order_status, is_valid_sale,
       order_purchase_timestamp, order_year_month, order_revenue, n_items, customer_city, customer_state, lat, lng
FROM fact_orders
