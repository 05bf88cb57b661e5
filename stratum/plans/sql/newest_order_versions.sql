-- Newest version per order (before the silver rules drop or quarantine any).
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, order_status DESC NULLS LAST, amount DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM order_versions
    WHERE order_id IS NOT NULL
) v
WHERE rn = 1
