-- needs: silver_orders
-- Silver orders rebuilt from all of bronze in one batch.
SELECT * FROM silver_orders
