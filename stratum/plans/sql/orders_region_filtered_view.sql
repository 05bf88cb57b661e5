-- needs: order_fact
-- Facts each reader may see: own region exactly, or everything for global readers.
SELECT r.reader, f.order_id, f.customer_id, f.product_id, f.order_date, f.amount, f.order_status, f.region
FROM reader_access r
JOIN order_fact f ON list_contains(r.groups, 'global-access') OR f.region = r.region
