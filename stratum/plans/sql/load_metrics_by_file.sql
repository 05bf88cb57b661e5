-- Per landed order file: rows loaded, newest source time, first and last load, load days.
SELECT source_file_path, count(*) AS rows_loaded, max(updated_at) AS max_updated_at,
       min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded,
       count(DISTINCT CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS loads
FROM order_versions
GROUP BY 1
