SELECT c.customer_unique_id, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS n_accounts,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS n_orders,
       CAST(count(DISTINCT c.customer_state) AS BIGINT) AS n_states
FROM shop_customers c LEFT JOIN (SELECT DISTINCT customer_id, order_id FROM clean_orders) o ON c.customer_id = o.customer_id
GROUP BY c.customer_unique_id
