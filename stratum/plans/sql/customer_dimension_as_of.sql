-- needs: customer_versions_dim
-- The customer version valid on 2025-06-15.
SELECT customer_id, name, region, customer_segment, effective_start_date
FROM customer_versions_dim
WHERE effective_start_date <= DATE '2025-06-15'
  AND (effective_end_date IS NULL OR DATE '2025-06-15' < effective_end_date)
