-- needs: visitor_events
-- Visitor sessions split where the gap to the previous click exceeds 30 minutes.
WITH gaps AS (
    SELECT customer_id, kind, event_timestamp,
           CASE WHEN lag(event_timestamp) OVER w IS NULL
                  OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS starts
    FROM visitor_events
    WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY event_timestamp, starts DESC
                                ROWS UNBOUNDED PRECEDING) AS session
    FROM gaps
)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE kind = 'page_view') AS page_views,
       bool_or(kind = 'purchase') AS has_purchase
FROM numbered
GROUP BY customer_id, session
