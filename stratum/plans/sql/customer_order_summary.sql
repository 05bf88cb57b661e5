-- needs: order_fact
-- Per buyer: orders, exact total spend, first and last order dates.
SELECT customer_id, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM order_fact
GROUP BY 1
