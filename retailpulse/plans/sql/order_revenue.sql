SELECT order_id, order_revenue, n_items FROM order_revenue
