-- needs: visitor_events
-- Per day: visitors with a view, a later cart, and a checkout later still (brute force).
WITH days AS (
    SELECT DISTINCT customer_id, event_date FROM visitor_events
), steps AS (
    SELECT d.event_date,
           EXISTS (SELECT 1 FROM visitor_events v WHERE v.customer_id = d.customer_id
                   AND v.event_date = d.event_date AND v.kind = 'page_view') AS viewed,
           EXISTS (SELECT 1 FROM visitor_events v JOIN visitor_events c
                     ON c.customer_id = v.customer_id AND c.event_date = v.event_date
                   WHERE v.customer_id = d.customer_id AND v.event_date = d.event_date
                     AND v.kind = 'page_view' AND c.kind = 'add_to_cart'
                     AND c.event_timestamp > v.event_timestamp) AS carted,
           EXISTS (SELECT 1 FROM visitor_events v JOIN visitor_events c
                     ON c.customer_id = v.customer_id AND c.event_date = v.event_date
                   JOIN visitor_events k
                     ON k.customer_id = v.customer_id AND k.event_date = v.event_date
                   WHERE v.customer_id = d.customer_id AND v.event_date = d.event_date
                     AND v.kind = 'page_view' AND c.kind = 'add_to_cart' AND k.kind = 'checkout'
                     AND c.event_timestamp > v.event_timestamp
                     AND k.event_timestamp > c.event_timestamp) AS checked_out
    FROM days d
)
SELECT event_date, count(*) FILTER (WHERE viewed) AS viewers, count(*) FILTER (WHERE carted) AS carters,
       count(*) FILTER (WHERE checked_out) AS checkouts
FROM steps
GROUP BY 1
