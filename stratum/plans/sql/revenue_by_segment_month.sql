-- needs: order_fact, customer_versions_dim
-- Monthly revenue per segment the buyer had on the order date.
SELECT d.customer_segment, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
       CAST(sum(CAST(f.amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue,
       count(DISTINCT f.order_id) AS order_count,
       count(DISTINCT f.customer_id) AS unique_customers
FROM order_fact f
JOIN customer_versions_dim d
  ON f.customer_id = d.customer_id
 AND d.effective_start_date <= f.order_date
 AND (d.effective_end_date IS NULL OR f.order_date < d.effective_end_date)
GROUP BY 1, 2
