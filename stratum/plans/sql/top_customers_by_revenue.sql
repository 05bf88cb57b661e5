-- needs: order_fact
-- Buyers ranked by exact total spend; ranks up to 100, ties kept.
WITH per AS (
    SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
           count(DISTINCT order_id) AS orders
    FROM order_fact WHERE amount IS NOT NULL GROUP BY 1
)
SELECT customer_id, revenue, orders, CAST(spend_rank AS INTEGER) AS spend_rank
FROM (SELECT *, rank() OVER (ORDER BY revenue DESC) AS spend_rank FROM per)
WHERE spend_rank <= 100
