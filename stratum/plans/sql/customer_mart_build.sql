-- needs: silver_customers, order_mart_build, click_sessions, abandoned_carts
-- Each customer with purchases, favourite category, visits and open carts.
SELECT s.customer_id, s.region, s.customer_segment,
       (SELECT count(*) FROM order_mart_build o WHERE o.customer_id = s.customer_id) AS orders,
       (SELECT CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) FROM order_mart_build o
        WHERE o.customer_id = s.customer_id) AS total_amount,
       (SELECT min(order_date) FROM order_mart_build o WHERE o.customer_id = s.customer_id) AS first_order_date,
       (SELECT max(order_date) FROM order_mart_build o WHERE o.customer_id = s.customer_id) AS last_order_date,
       t.category AS top_category,
       (SELECT count(*) FROM click_sessions v WHERE v.customer_id = s.customer_id) AS visits,
       (SELECT max(session_end) FROM click_sessions v WHERE v.customer_id = s.customer_id) AS last_visit,
       (SELECT count(*) FROM abandoned_carts a WHERE a.customer_id = s.customer_id) AS open_carts
FROM silver_customers s
LEFT JOIN (
    SELECT customer_id, category,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) AS place
    FROM order_mart_build WHERE category IS NOT NULL GROUP BY customer_id, category
) t ON t.customer_id = s.customer_id AND t.place = 1
