-- Click fact: one row per event_id, the copy loaded first (earliest load, then smaller path).
SELECT event_id, customer_id, event_type, product_id, event_timestamp,
       CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingestion_timestamp, source_file_path, customer_id NULLS FIRST,
                 event_type NULLS FIRST, product_id NULLS FIRST, event_timestamp NULLS FIRST) AS rn
    FROM click_events
    WHERE event_id IS NOT NULL
) e
WHERE rn = 1
