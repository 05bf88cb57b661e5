-- needs: order_fact, product_versions
-- Monthly revenue per category the product had on the order date (start <= date < end).
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
       CAST(sum(CAST(f.amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue,
       count(DISTINCT f.order_id) AS order_count
FROM order_fact f
JOIN product_versions p
  ON f.product_id = p.product_id
 AND p.effective_start_date <= f.order_date
 AND (p.effective_end_date IS NULL OR f.order_date < p.effective_end_date)
GROUP BY 1, 2
