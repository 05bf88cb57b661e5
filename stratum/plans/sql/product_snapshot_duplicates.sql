-- Products listed more than once in one extract.
SELECT snapshot_date, product_id, count(*) AS listings,
       count(DISTINCT (product_name, category)) AS distinct_listings,
       count(DISTINCT (product_name, category)) > 1 AS conflicting
FROM product_snapshots
GROUP BY 1, 2
HAVING count(*) > 1
