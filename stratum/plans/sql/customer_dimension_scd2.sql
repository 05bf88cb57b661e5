-- needs: customer_versions_dim
-- The type 2 customer dimension.
SELECT * FROM customer_versions_dim
