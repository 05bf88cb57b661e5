-- needs: order_fact
-- Per month, products ranked by exact revenue; ranks up to 10, ties kept.
WITH per AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id,
           CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
    FROM order_fact WHERE product_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT month, product_id, revenue, CAST(sales_rank AS INTEGER) AS sales_rank
FROM (SELECT *, rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS sales_rank FROM per)
WHERE sales_rank <= 10
