-- needs: visitor_events
-- Per product: distinct viewers, carters and buyers and the step conversion rates.
WITH per AS (
    SELECT product_id,
           count(DISTINCT customer_id) FILTER (WHERE kind = 'page_view') AS viewers,
           count(DISTINCT customer_id) FILTER (WHERE kind = 'add_to_cart') AS carters,
           count(DISTINCT customer_id) FILTER (WHERE kind = 'purchase') AS buyers
    FROM visitor_events WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT product_id, viewers, carters, buyers,
       CASE WHEN viewers > 0 THEN CAST(carters AS DOUBLE) / viewers END AS view_to_cart,
       CASE WHEN carters > 0 THEN CAST(buyers AS DOUBLE) / carters END AS cart_to_purchase
FROM per
