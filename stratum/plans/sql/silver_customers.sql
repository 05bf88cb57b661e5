-- Silver customers: newest version per customer; later load, then greater values win ties.
SELECT customer_id, name, email, phone, region, customer_segment, updated_at,
       TIMESTAMPTZ '2027-01-10 03:00:00+00' AS processed_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST,
                 name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
                 region DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
    FROM customer_versions
    WHERE customer_id IS NOT NULL
) c
WHERE rn = 1
