-- needs: product_versions
-- The product version valid on 2025-06-15.
SELECT product_id, product_name, category, effective_start_date
FROM product_versions
WHERE effective_start_date <= DATE '2025-06-15'
  AND (effective_end_date IS NULL OR DATE '2025-06-15' < effective_end_date)
