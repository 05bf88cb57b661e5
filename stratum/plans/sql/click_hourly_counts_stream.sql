-- needs: click_fact
-- Distinct events and visitors per UTC hour and event type, late events included.
SELECT CAST(time_bucket(INTERVAL 1 HOUR, event_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS TIMESTAMPTZ) AS window_start,
       event_type, count(DISTINCT event_id) AS events, count(DISTINCT customer_id) AS visitors
FROM click_fact
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
