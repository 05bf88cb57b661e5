-- needs: click_fact
-- Distinct visitors and events per day and event type.
SELECT event_date, event_type, count(DISTINCT customer_id) AS unique_users, count(*) AS event_count
FROM click_fact
GROUP BY 1, 2
