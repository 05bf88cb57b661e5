-- needs: revenue_by_region_month
-- The stored region report read back.
SELECT * FROM revenue_by_region_month
