-- needs: order_fact
-- Per month: active, first-time and returning buyers.
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM order_fact
), firsts AS (
    SELECT customer_id, min(month) AS first_month FROM active GROUP BY 1
)
SELECT a.month, count(*) AS active_customers,
       count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
       count(*) FILTER (WHERE a.month <> f.first_month) AS returning_customers
FROM active a JOIN firsts f ON a.customer_id = f.customer_id
GROUP BY 1
