-- needs: silver_customers
-- Every reader's view of silver customers, personal data masked outside the PII group.
SELECT r.reader, c.customer_id, c.name,
       CASE WHEN list_contains(r.groups, 'pii-authorized') THEN c.email
            ELSE left(c.email, 2) || '***@masked.com' END AS email,
       CASE WHEN list_contains(r.groups, 'pii-authorized') THEN c.phone
            ELSE '***-***-****' END AS phone,
       c.region, c.customer_segment
FROM reader_access r CROSS JOIN silver_customers c
