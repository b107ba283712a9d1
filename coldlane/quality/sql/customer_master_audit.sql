-- Staged customer records per status.
SELECT customer_status, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
    sum(is_clean)::BIGINT AS clean_rows, sum(duplicate_key)::BIGINT AS duplicate_rows,
    sum(inactive)::BIGINT AS inactive_rows, sum(invalid_status)::BIGINT AS invalid_status_rows,
    sum(contract_without_hq)::BIGINT AS contract_without_hq_rows
FROM stg_customer_reference
GROUP BY ALL
