-- needs: newest_order_versions, silver_orders
-- What became of every bronze order row, per load day.
WITH compared AS (
    SELECT v.order_id, v.ingestion_timestamp, k.order_id IS NOT NULL AS kept, k.order_date
    FROM order_versions v
    LEFT JOIN newest_order_versions k
      ON v.order_id = k.order_id AND v.customer_id IS NOT DISTINCT FROM k.customer_id
     AND v.product_id IS NOT DISTINCT FROM k.product_id AND v.order_date IS NOT DISTINCT FROM k.order_date
     AND v.amount IS NOT DISTINCT FROM k.amount AND v.order_status IS NOT DISTINCT FROM k.order_status
     AND v.updated_at IS NOT DISTINCT FROM k.updated_at
), judged AS (
    SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS load_date,
           CASE WHEN order_id IS NULL THEN 'missing_key'
                WHEN NOT kept THEN 'superseded'
                WHEN row_number() OVER (PARTITION BY order_id, kept ORDER BY ingestion_timestamp) > 1 THEN 'repeated'
                WHEN order_date IS NULL THEN 'missing_date'
                WHEN order_id IN (SELECT order_id FROM silver_orders) THEN 'loaded'
                ELSE 'quarantined' END AS outcome
    FROM compared
)
SELECT load_date, count(*) AS bronze_rows,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome = 'quarantined') AS quarantined,
       count(*) FILTER (outcome = 'missing_date') AS missing_date,
       count(*) FILTER (outcome = 'missing_key') AS missing_key,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'repeated') AS repeated
FROM judged
GROUP BY load_date
