-- needs: silver_orders
-- Each month's orders and revenue when its books closed, against those of today.
WITH versions AS (
    SELECT *, CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS day FROM order_versions WHERE order_id IS NOT NULL
), months AS (
    SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS month FROM versions WHERE day IS NOT NULL
), at_close AS (
    SELECT m.month, v.*, row_number() OVER (
        PARTITION BY m.month, order_id
        ORDER BY updated_at DESC NULLS LAST, order_status DESC NULLS LAST, amount DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM months m JOIN versions v
      ON epoch_us(v.ingestion_timestamp) < epoch_us(m.month + INTERVAL 1 MONTH + INTERVAL 1 DAY)
), closed AS (
    SELECT order_id, month, amount FROM at_close
    WHERE rn = 1 AND date_trunc('month', day) = month AND customer_id IS NOT NULL AND NOT coalesce(amount < 0, false)
      AND strftime(day, '%Y-%m-%d') = order_date
), today AS (
    SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS month, amount FROM silver_orders
)
SELECT coalesce(c.month, t.month) AS month,
       CAST(coalesce(sum(CAST(c.amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS closed_revenue,
       CAST(coalesce(sum(CAST(t.amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS current_revenue,
       count(*) FILTER (WHERE c.order_id IS NULL) AS orders_added,
       count(*) FILTER (WHERE t.order_id IS NULL) AS orders_removed,
       count(*) FILTER (WHERE c.order_id IS NOT NULL AND t.order_id IS NOT NULL
                          AND c.amount IS DISTINCT FROM t.amount) AS orders_changed
FROM closed c FULL OUTER JOIN today t ON c.order_id = t.order_id AND c.month = t.month
GROUP BY 1
