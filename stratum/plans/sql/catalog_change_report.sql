-- needs: accepted_listings
-- Category or name changes between consecutive extract dates.
WITH dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)
)
SELECT n.product_id, d.previous_date, d.snapshot_date,
       o.category AS old_category, n.category AS new_category,
       o.product_name AS old_name, n.product_name AS new_name,
       o.category IS DISTINCT FROM n.category AS category_changed,
       o.product_name IS DISTINCT FROM n.product_name AS name_changed
FROM dates d
JOIN accepted_listings n ON n.snapshot_date = d.snapshot_date
JOIN accepted_listings o ON o.snapshot_date = d.previous_date AND o.product_id = n.product_id
WHERE o.category IS DISTINCT FROM n.category OR o.product_name IS DISTINCT FROM n.product_name
