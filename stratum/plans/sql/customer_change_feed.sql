-- Row changes of silver customers between the loads up to two instants.
WITH before_versions AS (
    SELECT * FROM customer_versions WHERE ingestion_timestamp <= TIMESTAMPTZ '2026-06-30 00:00:00+00'
), after_versions AS (
    SELECT * FROM customer_versions WHERE ingestion_timestamp <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
), before_state AS (
SELECT customer_id, name, email, phone, region, customer_segment, updated_at,
       TIMESTAMPTZ '2027-01-10 03:00:00+00' AS processed_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST,
                 name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
                 region DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
    FROM before_versions
    WHERE customer_id IS NOT NULL
) c
WHERE rn = 1

), after_state AS (
SELECT customer_id, name, email, phone, region, customer_segment, updated_at,
       TIMESTAMPTZ '2027-01-10 03:00:00+00' AS processed_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST,
                 name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
                 region DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
    FROM after_versions
    WHERE customer_id IS NOT NULL
) c
WHERE rn = 1

)
SELECT 'insert' AS change_type, a.customer_id, a.name, a.email, a.phone, a.region, a.customer_segment, a.updated_at
FROM after_state a WHERE a.customer_id NOT IN (SELECT customer_id FROM before_state)
UNION ALL
SELECT 'delete', b.customer_id, b.name, b.email, b.phone, b.region, b.customer_segment, b.updated_at
FROM before_state b WHERE b.customer_id NOT IN (SELECT customer_id FROM after_state)
UNION ALL
SELECT t.* FROM before_state b JOIN after_state a ON a.customer_id = b.customer_id,
LATERAL (SELECT 'update_preimage' AS change_type, b.customer_id, b.name, b.email, b.phone, b.region, b.customer_segment, b.updated_at
         UNION ALL
         SELECT 'update_postimage', a.customer_id, a.name, a.email, a.phone, a.region, a.customer_segment, a.updated_at) t
WHERE b.name IS DISTINCT FROM a.name OR b.email IS DISTINCT FROM a.email
   OR b.phone IS DISTINCT FROM a.phone OR b.region IS DISTINCT FROM a.region
   OR b.customer_segment IS DISTINCT FROM a.customer_segment OR b.updated_at IS DISTINCT FROM a.updated_at
