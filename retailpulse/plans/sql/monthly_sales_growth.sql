SELECT m.order_year_month, m.total_sales, p.total_sales AS prev_sales,
       CASE WHEN p.total_sales <> 0 THEN CAST(m.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS growth_rate,
       CAST(sum(m.total_sales) OVER (ORDER BY m.order_year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_sales
FROM monthly_sales m LEFT JOIN monthly_sales p
  ON strftime(CAST(m.order_year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.order_year_month
