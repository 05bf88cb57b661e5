-- needs: order_fact, product_versions
-- Category report with both ends inclusive and open versions ending on the run date.
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
       CAST(sum(CAST(f.amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue,
       count(DISTINCT f.order_id) AS order_count
FROM order_fact f
JOIN product_versions p
  ON f.product_id = p.product_id
 AND f.order_date BETWEEN p.effective_start_date AND coalesce(p.effective_end_date, DATE '2027-01-10')
GROUP BY 1, 2
