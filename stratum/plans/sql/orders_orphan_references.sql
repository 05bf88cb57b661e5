-- needs: silver_orders, silver_customers
-- Silver orders whose buyer is unknown or whose product is in no catalogue extract.
SELECT o.order_id, o.customer_id, o.product_id,
       c.customer_id IS NULL AS missing_customer,
       (o.product_id IS NOT NULL AND p.product_id IS NULL) AS missing_product
FROM silver_orders o
LEFT JOIN (SELECT DISTINCT customer_id FROM silver_customers) c ON o.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT product_id FROM product_snapshots) p ON o.product_id = p.product_id
WHERE c.customer_id IS NULL OR (o.product_id IS NOT NULL AND p.product_id IS NULL)
