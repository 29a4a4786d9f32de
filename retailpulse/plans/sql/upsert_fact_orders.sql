SELECT order_id, customer_unique_id, order_status, is_valid_sale, order_purchase_timestamp,
       order_revenue, customer_state FROM fact_orders
