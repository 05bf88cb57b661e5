-- needs: silver_orders, silver_customers, order_fact, click_fact
-- Each order with its buyer's clicks from 6 days before the order date to that date.
SELECT o.order_id, o.customer_id, o.product_id, o.order_date,
       count(c.event_id) AS clicks,
       count(c.event_id) FILTER (c.product_id = o.product_id) AS product_clicks,
       min(c.event_timestamp) AS first_click, max(c.event_timestamp) AS last_click
FROM order_fact o
LEFT JOIN click_fact c
  ON c.customer_id = o.customer_id AND c.event_date BETWEEN o.order_date - 6 AND o.order_date
GROUP BY ALL
