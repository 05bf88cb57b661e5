-- Per run-date folder: rows loaded, distinct rows ignoring load time, repeats.
WITH tagged AS (
    SELECT try_cast(regexp_extract(source_file_path, 'landing/erp/orders/([^/]+)/', 1) AS DATE) AS run_date,
           order_id, customer_id, product_id, order_date, amount, order_status, updated_at, source_file_path
    FROM order_versions
), distinct_rows AS (
    SELECT run_date, order_id, customer_id, product_id, order_date, amount, order_status,
           updated_at, source_file_path, count(*) AS n
    FROM tagged GROUP BY ALL
)
SELECT run_date, CAST(sum(n) AS BIGINT) AS rows_loaded, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM distinct_rows
GROUP BY 1
