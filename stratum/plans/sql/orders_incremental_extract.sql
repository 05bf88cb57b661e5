-- Source orders changed strictly after the stored 'orders' watermark (the epoch if none).
WITH mark AS (
    SELECT coalesce(max(CAST(last_watermark AS TIMESTAMP) AT TIME ZONE 'UTC'),
                    CAST(TIMESTAMP '1970-01-01 00:00:00' AT TIME ZONE 'UTC' AS TIMESTAMPTZ)) AS w
    FROM ingestion_watermarks WHERE source_name = 'orders'
)
SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.amount, o.order_status, o.updated_at
FROM order_versions o, mark
WHERE o.updated_at > mark.w
