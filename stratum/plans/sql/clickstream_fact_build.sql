-- needs: click_fact
-- The click fact after all deliveries.
SELECT * FROM click_fact
