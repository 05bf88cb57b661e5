-- Per creation month: shipped orders and median and 90th percentile hours to ship.
WITH per_order AS (
    SELECT order_id, min(updated_at) AS created_at,
           min(updated_at) FILTER (WHERE lower(trim(order_status)) = 'shipped') AS shipped_at
    FROM order_versions
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY 1
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS month,
       count(*) AS shipped_orders,
       quantile_cont((epoch_us(shipped_at) - epoch_us(created_at)) / 3600000000.0, 0.5) AS median_hours,
       quantile_cont((epoch_us(shipped_at) - epoch_us(created_at)) / 3600000000.0, 0.9) AS p90_hours
FROM per_order
WHERE shipped_at IS NOT NULL
GROUP BY 1
