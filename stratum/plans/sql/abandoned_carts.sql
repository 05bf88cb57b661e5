-- needs: visitor_events
-- Add-to-cart events with no purchase of the product by the visitor within 24 hours (brute force).
SELECT c.event_id, c.customer_id, c.product_id, c.event_timestamp AS cart_time
FROM visitor_events c
WHERE c.kind = 'add_to_cart' AND c.product_id IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM visitor_events p
      WHERE p.kind = 'purchase' AND p.customer_id = c.customer_id AND p.product_id = c.product_id
        AND p.event_timestamp >= c.event_timestamp
        AND epoch_us(p.event_timestamp) <= epoch_us(c.event_timestamp) + 86400000000)
