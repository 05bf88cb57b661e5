-- needs: silver_customers, product_versions
-- The stored category report of the whole order flow: rows without updated_at are never extracted.
WITH extracted_versions AS (
    SELECT * FROM order_versions WHERE updated_at IS NOT NULL
), silver_orders AS (
SELECT order_id, customer_id, product_id, CAST(order_date AS DATE) AS order_date, amount,
       order_status, updated_at, TIMESTAMPTZ '2027-01-10 03:00:00+00' AS processed_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, order_status DESC NULLS LAST, amount DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM extracted_versions
    WHERE order_id IS NOT NULL
) v
WHERE rn = 1
  AND order_date IS NOT NULL
  AND customer_id IS NOT NULL
  AND NOT coalesce(amount < 0, false)
  AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m-%d') = order_date

), order_fact AS (
SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.amount, o.order_status, c.region
FROM silver_orders o
LEFT JOIN silver_customers c ON o.customer_id = c.customer_id

)
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
       CAST(sum(CAST(f.amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue,
       count(DISTINCT f.order_id) AS order_count
FROM order_fact f
JOIN product_versions p
  ON f.product_id = p.product_id
 AND p.effective_start_date <= f.order_date
 AND (p.effective_end_date IS NULL OR f.order_date < p.effective_end_date)
GROUP BY 1, 2
