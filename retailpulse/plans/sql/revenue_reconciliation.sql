SELECT order_id, paid_total, billed_total,
       CAST(paid_total - billed_total AS DECIMAL(18,2)) AS difference, n_payments, n_items,
       CASE WHEN n_items = 0 THEN 'no_lines' WHEN n_payments = 0 THEN 'no_payment'
            WHEN paid_total = billed_total THEN 'match' WHEN paid_total > billed_total THEN 'paid_more'
            ELSE 'paid_less' END AS reconciliation
FROM revenue_components
