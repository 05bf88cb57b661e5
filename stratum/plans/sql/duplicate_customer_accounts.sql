-- needs: silver_customers
-- Customer accounts connected by equal e-mail addresses or phone numbers, with their group.
WITH RECURSIVE held AS (
    SELECT customer_id, 'mail ' || lower(trim(email)) AS contact FROM silver_customers WHERE contains(email, '@')
    UNION
    SELECT customer_id, 'phone ' || right(digits, 10)
    FROM (SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM silver_customers)
    WHERE length(digits) >= 10
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM held a JOIN held b ON a.contact = b.contact AND a.customer_id <> b.customer_id
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one
)
SELECT one AS customer_id, min(other) AS group_id, count(*) AS accounts FROM reached GROUP BY one
