-- needs: order_fact, product_versions, customer_versions_dim
-- Every order with its product's and buyer's attributes as of the order date.
SELECT o.*, p.product_name, p.category, c.customer_segment, c.region AS region_at_order
FROM order_fact o
LEFT JOIN product_versions p
  ON p.product_id = o.product_id AND p.effective_start_date <= o.order_date
 AND (p.effective_end_date IS NULL OR o.order_date < p.effective_end_date)
LEFT JOIN customer_versions_dim c
  ON c.customer_id = o.customer_id AND c.effective_start_date <= o.order_date
 AND (c.effective_end_date IS NULL OR o.order_date < c.effective_end_date)
