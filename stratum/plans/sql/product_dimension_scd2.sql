-- needs: product_versions
-- The type 2 product dimension.
SELECT * FROM product_versions
