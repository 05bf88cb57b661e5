-- needs: newest_order_versions
-- Newest versions that have a date but break a load rule, with the rules broken.
WITH tagged AS (
    SELECT *,
           list_filter([
               CASE WHEN customer_id IS NULL THEN 'customer_id_not_null' END,
               CASE WHEN amount < 0 THEN 'amount_not_negative' END,
               CASE WHEN NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND coalesce(strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m-%d') = order_date, false))
                    THEN 'order_date_valid' END], lambda x: x IS NOT NULL) AS broken_rules
    FROM newest_order_versions
    WHERE order_date IS NOT NULL
)
SELECT order_id, customer_id, product_id, order_date, amount, order_status, updated_at, broken_rules
FROM tagged
WHERE len(broken_rules) > 0
