-- Per source table: rows, newest source and load times, rows loaded over a day late.
WITH timed AS (
    SELECT 'orders' AS source_name, updated_at AS source_time, ingestion_timestamp FROM order_versions
    UNION ALL
    SELECT 'customers', updated_at, ingestion_timestamp FROM customer_versions
    UNION ALL
    SELECT 'clickstream', event_timestamp, ingestion_timestamp FROM click_events
)
SELECT source_name, count(*) AS row_count, max(source_time) AS max_source_time,
       max(ingestion_timestamp) AS max_ingested,
       count(*) FILTER (WHERE epoch_us(ingestion_timestamp) - epoch_us(source_time) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE source_time IS NULL) AS null_source_time
FROM timed
GROUP BY 1
