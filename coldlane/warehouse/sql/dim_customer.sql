-- One row per account, from its best record.
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_hq_id,
    customer_hq_name, customer_name, customer_status AS status_code,
    ifnull(list_position(['CONTRACT', 'COMMIT', 'OPENMARKET'], customer_status), -1)::BIGINT
        AS status_key,
    customer_region, customer_segment, sales_rep_id,
    ifnull(active_flag = 'Y', false)::INT AS is_active,
    duplicate_key, missing_hq, contract_without_hq, (status_key = -1)::INT AS status_defaulted,
    is_clean
FROM stg_customer_reference
WHERE dedup_rank = 1
UNION ALL
SELECT -1, 'UNKNOWN', NULL, 'Unknown', 'Unknown', 'UNKNOWN', -1, NULL, NULL, NULL, 0, 0, 0, 0, 0, 0
