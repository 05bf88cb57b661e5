-- needs: order_fact
-- Buyers of each first-order month cohort active in each later month.
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM order_fact
), firsts AS (
    SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1
), counts AS (
    SELECT f.cohort_month,
           CAST(datediff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM active a JOIN firsts f ON a.customer_id = f.customer_id
    GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, s.cohort_size, c.active_customers,
       c.active_customers / s.cohort_size AS retention
FROM counts c JOIN sizes s ON c.cohort_month = s.cohort_month
