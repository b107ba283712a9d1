-- One row per delivery location, from its best record.
WITH tidied AS (
    SELECT ship_to_id, customer_id, trim(ship_to_name, ' ') AS ship_to_name,
    trim(city, ' ') AS city,
        trim(state_province, ' ') AS state_province,
        ifnull(active_flag = 'Y', false)::INT AS is_active,
        count(*) OVER (PARTITION BY ship_to_id) AS duplicate_count, batch_id
    FROM shipto_reference
), best AS (
    SELECT DISTINCT ON (ship_to_id) * EXCLUDE (batch_id)
    FROM tidied
    ORDER BY is_active DESC, batch_id, customer_id, ship_to_name, city, state_province
)
SELECT row_number() OVER (ORDER BY ship_to_id) AS ship_to_key, * FROM best
UNION ALL
SELECT -1, 'UNKNOWN', NULL, 'Unknown', NULL, NULL, 0, 0
