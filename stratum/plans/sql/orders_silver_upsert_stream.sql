-- needs: silver_orders
-- Silver orders after streaming all bronze orders: equal to one batch of all rows.
SELECT * FROM silver_orders
