-- needs: orders_region_filtered_view
-- Each reader's region report over the facts the reader may see.
SELECT reader, region, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM orders_region_filtered_view
GROUP BY 1, 2, 3
