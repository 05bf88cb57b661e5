-- Per load day: click rows, distinct events, redeliveries of earlier events, exact copies.
WITH first_load AS (
    SELECT event_id, min(ingestion_timestamp) AS first_in FROM click_events GROUP BY 1
), tagged AS (
    SELECT c.*, CAST(timezone('UTC', c.ingestion_timestamp) AS DATE) AS load_date, f.first_in
    FROM click_events c LEFT JOIN first_load f ON c.event_id = f.event_id
), per_day AS (
    SELECT load_date, count(*) AS rows_loaded, count(DISTINCT event_id) AS distinct_events,
           count(*) FILTER (WHERE ingestion_timestamp > first_in) AS seen_before
    FROM tagged GROUP BY 1
), copies AS (
    SELECT load_date, CAST(sum(n) - count(*) AS BIGINT) AS exact_copies
    FROM (SELECT load_date, event_id, customer_id, event_type, product_id, event_timestamp,
                 source_file_path, ingestion_timestamp, count(*) AS n
          FROM tagged GROUP BY ALL)
    GROUP BY 1
)
SELECT p.load_date, p.rows_loaded, p.distinct_events, p.seen_before, c.exact_copies
FROM per_day p JOIN copies c ON p.load_date = c.load_date
