-- Per event day and arrival-delay bucket, events counted at their first delivery.
WITH first_delivery AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY ingestion_timestamp, source_file_path, customer_id NULLS FIRST,
                     event_type NULLS FIRST, product_id NULLS FIRST, event_timestamp NULLS FIRST) AS rn
        FROM click_events WHERE event_id IS NOT NULL)
    WHERE rn = 1 AND event_timestamp IS NOT NULL
), delayed AS (
    SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
           epoch_us(ingestion_timestamp) - epoch_us(event_timestamp) AS delay_us
    FROM first_delivery
)
SELECT event_date,
       CASE WHEN delay_us >= 168 * 3600000000 THEN 'over_7d'
            WHEN delay_us >= 24 * 3600000000 THEN '1d_to_7d'
            WHEN delay_us >= 2 * 3600000000 THEN '2h_to_1d'
            ELSE 'under_2h' END AS bucket,
       count(*) AS events
FROM delayed
GROUP BY 1, 2
