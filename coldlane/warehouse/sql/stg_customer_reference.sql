-- Every customer record, tidied, ranked and flagged.
WITH tidied AS (
    SELECT * REPLACE (
        trim(customer_name, ' ') AS customer_name,
        trim(customer_hq_name, ' ') AS customer_hq_name,
        upper(trim(customer_status, ' ')) AS customer_status)
    FROM customer_reference
)
SELECT *,
    count(*) OVER copies AS duplicate_count,
    row_number() OVER (copies ORDER BY active_flag IS DISTINCT FROM 'Y', customer_hq_id IS NULL,
        batch_id, customer_hq_id, customer_name, customer_hq_name, customer_status_key,
        customer_status, customer_region, customer_segment, sales_rep_id,
        active_flag) AS dedup_rank,
    (duplicate_count > 1)::INT AS duplicate_key,
    ifnull(customer_name = '', true)::INT AS missing_name,
    (customer_hq_id IS NULL)::INT AS missing_hq,
    (customer_status_key IS NULL)::INT AS missing_status_key,
    ifnull(customer_status NOT IN ('CONTRACT', 'COMMIT', 'OPENMARKET'), true)::INT
        AS invalid_status,
    ifnull(active_flag = 'N', true)::INT AS inactive,
    ifnull(customer_status = 'CONTRACT', false)::INT * missing_hq AS contract_without_hq,
    (customer_id IS NOT NULL AND duplicate_key + missing_name + invalid_status = 0)::INT AS is_clean
FROM tidied
WINDOW copies AS (PARTITION BY customer_id)
