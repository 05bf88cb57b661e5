-- needs: order_fact
-- The gold order fact.
SELECT * FROM order_fact
