-- Silver orders as the source stood at 2025-12-31 23:59:59.999999 UTC.
WITH known_versions AS (
    SELECT * FROM order_versions WHERE updated_at <= TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'
)
SELECT order_id, customer_id, product_id, CAST(order_date AS DATE) AS order_date, amount,
       order_status, updated_at, TIMESTAMPTZ '2027-01-10 03:00:00+00' AS processed_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, order_status DESC NULLS LAST, amount DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM known_versions
    WHERE order_id IS NOT NULL
) v
WHERE rn = 1
  AND order_date IS NOT NULL
  AND customer_id IS NOT NULL
  AND NOT coalesce(amount < 0, false)
  AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m-%d') = order_date
