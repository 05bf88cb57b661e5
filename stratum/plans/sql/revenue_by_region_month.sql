-- needs: order_fact
-- Monthly revenue, orders and buyers per region as stored.
SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM order_fact
GROUP BY 1, 2
