-- needs: cart_funnel_daily
-- The stored daily funnel after streaming all clicks.
SELECT * FROM cart_funnel_daily
