-- The watermark table after extracting orders changed since the stored 'orders' mark.
WITH mark AS (
    SELECT coalesce(max(CAST(last_watermark AS TIMESTAMP) AT TIME ZONE 'UTC'),
                    CAST(TIMESTAMP '1970-01-01 00:00:00' AT TIME ZONE 'UTC' AS TIMESTAMPTZ)) AS w
    FROM ingestion_watermarks WHERE source_name = 'orders'
), landed AS (
    SELECT max(o.updated_at) AS m FROM order_versions o, mark WHERE o.updated_at > mark.w
)
SELECT source_name, last_watermark, updated_at
FROM ingestion_watermarks
WHERE source_name <> 'orders' OR (SELECT m FROM landed) IS NULL
UNION ALL
SELECT 'orders', strftime(timezone('UTC', m), '%Y-%m-%d %H:%M:%S.%f'), TIMESTAMPTZ '2027-01-10 03:00:00+00'
FROM landed WHERE m IS NOT NULL
