-- Order versions whose amount differs from that of the version before.
SELECT order_id, updated_at AS changed_at, old_amount, amount AS new_amount
FROM (
    SELECT *, lag(amount) OVER w AS old_amount, row_number() OVER w AS seq
    FROM order_versions
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    WINDOW w AS (PARTITION BY order_id
                 ORDER BY updated_at, order_status NULLS FIRST, amount NULLS FIRST)
) v
WHERE seq > 1 AND old_amount IS DISTINCT FROM amount
