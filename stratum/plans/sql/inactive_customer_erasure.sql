-- needs: silver_customers
-- Silver customers, without personal data unless some row shows contact since the cut-off.
WITH seen AS (
    SELECT customer_id FROM order_versions WHERE updated_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
    UNION SELECT customer_id FROM customer_versions WHERE updated_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
    UNION SELECT customer_id FROM click_events WHERE event_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
)
SELECT s.customer_id, CASE WHEN c.customer_id IS NOT NULL THEN name END AS name,
       CASE WHEN c.customer_id IS NOT NULL THEN email END AS email,
       CASE WHEN c.customer_id IS NOT NULL THEN phone END AS phone,
       region, customer_segment, c.customer_id IS NULL AS erased
FROM silver_customers s LEFT JOIN seen c ON c.customer_id = s.customer_id
