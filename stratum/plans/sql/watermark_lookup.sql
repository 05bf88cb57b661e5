-- Stored watermark of each requested source, the epoch when none is stored.
SELECT s.source_name,
       coalesce(max(CAST(w.last_watermark AS TIMESTAMP) AT TIME ZONE 'UTC'),
                CAST(TIMESTAMP '1970-01-01 00:00:00' AT TIME ZONE 'UTC' AS TIMESTAMPTZ)) AS last_watermark
FROM (VALUES ('orders'), ('customers'), ('payments'), ('clickstream')) AS s(source_name)
LEFT JOIN ingestion_watermarks w ON w.source_name = s.source_name
GROUP BY 1
