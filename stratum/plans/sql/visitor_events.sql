-- needs: click_fact
-- Identified, typed, timed click events with the type folded to lower case.
SELECT *, lower(trim(event_type)) AS kind
FROM click_fact
WHERE customer_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
