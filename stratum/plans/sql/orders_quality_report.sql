-- needs: newest_order_versions
-- Violations per order rule: bronze rows for the key rule, kept versions for the rest.
SELECT 'order_id_not_null' AS rule, 'drop' AS action,
       (SELECT count(*) FROM order_versions WHERE order_id IS NULL) AS violations
UNION ALL
SELECT 'order_date_not_null', 'drop', count(*) FILTER (WHERE order_date IS NULL) FROM newest_order_versions
UNION ALL
SELECT 'customer_id_not_null', 'fail',
       count(*) FILTER (WHERE order_date IS NOT NULL AND customer_id IS NULL) FROM newest_order_versions
UNION ALL
SELECT 'amount_not_negative', 'fail',
       count(*) FILTER (WHERE order_date IS NOT NULL AND amount < 0) FROM newest_order_versions
UNION ALL
SELECT 'order_date_valid', 'fail',
       count(*) FILTER (WHERE order_date IS NOT NULL AND NOT (
           regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND coalesce(strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m-%d') = order_date, false)))
FROM newest_order_versions
