-- needs: order_fact, product_versions
-- Monthly revenue under each product's current category.
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
       CAST(sum(CAST(f.amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue,
       count(DISTINCT f.order_id) AS order_count
FROM order_fact f
JOIN product_versions p ON f.product_id = p.product_id AND p.is_current
GROUP BY 1, 2
