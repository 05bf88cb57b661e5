-- Catalogue listings, one per product and extract; conflicting repeated listings removed.
SELECT * FROM (SELECT DISTINCT snapshot_date, product_id, product_name, category FROM product_snapshots)
QUALIFY count(*) OVER (PARTITION BY snapshot_date, product_id) = 1
