-- Status changes between successive versions of each order.
WITH statuses AS (
    SELECT order_id, updated_at, ingestion_timestamp, lower(trim(order_status)) AS status
    FROM order_versions
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND order_status IS NOT NULL
), runs AS (
    SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, ingestion_timestamp, status) AS from_status
    FROM statuses
)
SELECT from_status, status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM runs
WHERE from_status IS NOT NULL AND from_status <> status
GROUP BY 1, 2
