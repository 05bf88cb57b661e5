-- needs: order_fact
-- Recency, frequency and monetary scores from ranks among all buyers.
WITH per AS (
    SELECT customer_id, CAST(datediff('day', max(order_date), DATE '2027-01-01') AS INTEGER) AS recency_days,
           count(DISTINCT order_id) AS frequency,
           CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS monetary
    FROM order_fact GROUP BY 1
), ranked AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY recency_days DESC) AS r_rank,
           rank() OVER (ORDER BY frequency ASC) AS f_rank,
           rank() OVER (ORDER BY monetary ASC NULLS FIRST) AS m_rank
    FROM per
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (r_rank - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (f_rank - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (m_rank - 1) / n) AS INTEGER) AS m_score
FROM ranked
