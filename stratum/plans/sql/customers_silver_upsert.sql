-- needs: silver_customers
-- Silver customers after loading every customer version.
SELECT * FROM silver_customers
