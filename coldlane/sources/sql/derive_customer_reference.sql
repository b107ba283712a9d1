-- The accounts that the sales lines name, as a customer master.
SELECT DISTINCT ship_to AS customer_id, nullif(hq_name, '') AS customer_hq_id,
    customer_hq_id AS customer_name, customer_hq_id AS customer_hq_name,
    nullif(customer_program_status, '') AS customer_status_key,
    customer_status_key AS customer_status, 'Y' AS active_flag
FROM order_lines
WHERE ship_to <> ''
