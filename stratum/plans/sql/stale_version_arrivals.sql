-- Order versions loaded after a newer version of the same order had been loaded.
SELECT order_id, updated_at, ingestion_timestamp, newest_loaded_updated_at
FROM (
    SELECT *, max(updated_at) OVER (
        PARTITION BY order_id ORDER BY epoch_us(ingestion_timestamp)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_loaded_updated_at
    FROM order_versions
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
)
WHERE newest_loaded_updated_at > updated_at
