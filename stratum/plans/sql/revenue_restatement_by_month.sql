-- needs: revenue_by_category_month_all_orders, revenue_by_current_category_month
-- Point-in-time against current-category revenue per category and month.
SELECT coalesce(a.category, c.category) AS category, coalesce(a.month, c.month) AS month,
       a.total_revenue AS point_in_time_revenue, c.total_revenue AS current_category_revenue,
       coalesce(c.total_revenue, 0.0) - coalesce(a.total_revenue, 0.0) AS restatement
FROM revenue_by_category_month_all_orders a
FULL OUTER JOIN revenue_by_current_category_month c
  ON a.category IS NOT DISTINCT FROM c.category AND a.month = c.month
