-- The customer statuses with their active customers.
SELECT *,
    (SELECT count(*) FROM dim_customer c WHERE c.is_active = 1 AND c.status_key = s.status_key)
        AS active_customers
FROM (
    VALUES (1::BIGINT, 'CONTRACT', 'Contract', 1, 1), (2, 'COMMIT', 'Commit', 2, 1),
        (3, 'OPENMARKET', 'Open Market', 3, 1), (-1, 'UNKNOWN', 'Unknown', 99, 0)
) s(status_key, status_code, status_label, sort_order, is_active)
