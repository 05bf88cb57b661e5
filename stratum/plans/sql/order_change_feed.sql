-- Row changes of silver orders between the loads up to two instants.
WITH before_versions AS (
    SELECT * FROM order_versions WHERE ingestion_timestamp <= TIMESTAMPTZ '2026-12-20 00:00:00+00'
), after_versions AS (
    SELECT * FROM order_versions WHERE ingestion_timestamp <= TIMESTAMPTZ '2027-01-09 00:00:00+00'
), before_state AS (
SELECT order_id, customer_id, product_id, CAST(order_date AS DATE) AS order_date, amount,
       order_status, updated_at, TIMESTAMPTZ '2027-01-10 03:00:00+00' AS processed_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, order_status DESC NULLS LAST, amount DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM before_versions
    WHERE order_id IS NOT NULL
) v
WHERE rn = 1
  AND order_date IS NOT NULL
  AND customer_id IS NOT NULL
  AND NOT coalesce(amount < 0, false)
  AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m-%d') = order_date

), after_state AS (
SELECT order_id, customer_id, product_id, CAST(order_date AS DATE) AS order_date, amount,
       order_status, updated_at, TIMESTAMPTZ '2027-01-10 03:00:00+00' AS processed_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, order_status DESC NULLS LAST, amount DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM after_versions
    WHERE order_id IS NOT NULL
) v
WHERE rn = 1
  AND order_date IS NOT NULL
  AND customer_id IS NOT NULL
  AND NOT coalesce(amount < 0, false)
  AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m-%d') = order_date

)
SELECT 'insert' AS change_type, a.order_id, a.customer_id, a.product_id, a.order_date, a.amount, a.order_status, a.updated_at
FROM after_state a WHERE a.order_id NOT IN (SELECT order_id FROM before_state)
UNION ALL
SELECT 'delete', b.order_id, b.customer_id, b.product_id, b.order_date, b.amount, b.order_status, b.updated_at
FROM before_state b WHERE b.order_id NOT IN (SELECT order_id FROM after_state)
UNION ALL
SELECT t.change_type, t.order_id, t.customer_id, t.product_id, t.order_date, t.amount, t.order_status, t.updated_at
FROM before_state b JOIN after_state a ON a.order_id = b.order_id,
LATERAL (SELECT 'update_preimage' AS change_type, b.order_id, b.customer_id, b.product_id, b.order_date, b.amount, b.order_status, b.updated_at
         UNION ALL
         SELECT 'update_postimage', a.order_id, a.customer_id, a.product_id, a.order_date, a.amount, a.order_status, a.updated_at) t
WHERE b.customer_id IS DISTINCT FROM a.customer_id OR b.product_id IS DISTINCT FROM a.product_id
   OR b.order_date IS DISTINCT FROM a.order_date OR b.amount IS DISTINCT FROM a.amount
   OR b.order_status IS DISTINCT FROM a.order_status OR b.updated_at IS DISTINCT FROM a.updated_at
