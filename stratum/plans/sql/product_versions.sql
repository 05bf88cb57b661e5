-- Type 2 product versions from the catalogue extracts, derived with lag and lead.
WITH listings AS (
    SELECT DISTINCT snapshot_date, product_id, product_name, category FROM product_snapshots
), accepted AS (
    SELECT * FROM listings
    QUALIFY count(*) OVER (PARTITION BY snapshot_date, product_id) = 1
), marked AS (
    SELECT *,
           lag(category) OVER w AS prev_category,
           lag(product_name) OVER w AS prev_name,
           row_number() OVER w AS seq
    FROM accepted
    WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date)
), opens AS (
    SELECT * FROM marked
    WHERE seq = 1 OR prev_category IS DISTINCT FROM category OR prev_name IS DISTINCT FROM product_name
)
SELECT product_id, product_name, category,
       snapshot_date AS effective_start_date,
       lead(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS effective_end_date,
       lead(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date) IS NULL AS is_current
FROM opens
