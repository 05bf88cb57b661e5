-- Type 2 customer versions: a new version whenever segment or region changes.
WITH changes AS (
    SELECT DISTINCT customer_id, name, email, phone, region, customer_segment, updated_at,
           ingestion_timestamp
    FROM customer_versions
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
), marked AS (
    SELECT *,
           lag(customer_segment) OVER w AS prev_segment,
           lag(region) OVER w AS prev_region,
           row_number() OVER w AS seq
    FROM changes
    WINDOW w AS (PARTITION BY customer_id
                 ORDER BY updated_at, ingestion_timestamp, name NULLS FIRST, email NULLS FIRST,
                          phone NULLS FIRST, region NULLS FIRST, customer_segment NULLS FIRST)
), opens AS (
    SELECT * FROM marked
    WHERE seq = 1 OR prev_segment IS DISTINCT FROM customer_segment
       OR prev_region IS DISTINCT FROM region
)
SELECT customer_id, name, region, customer_segment,
       CAST(timezone('UTC', updated_at) AS DATE) AS effective_start_date,
       lead(CAST(timezone('UTC', updated_at) AS DATE)) OVER w AS effective_end_date,
       lead(customer_id) OVER w IS NULL AS is_current
FROM opens
WINDOW w AS (PARTITION BY customer_id
             ORDER BY updated_at, ingestion_timestamp, name NULLS FIRST, email NULLS FIRST,
                      phone NULLS FIRST, region NULLS FIRST, customer_segment NULLS FIRST)
