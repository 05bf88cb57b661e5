-- Products listed with differing values within one catalogue extract.
SELECT snapshot_date, product_id, count(*) AS distinct_listings
FROM (SELECT DISTINCT snapshot_date, product_id, product_name, category FROM product_snapshots)
GROUP BY 1, 2
HAVING count(*) > 1
