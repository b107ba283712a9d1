-- One row per carrier of a clean load.
SELECT row_number() OVER (ORDER BY carrier_id) AS carrier_key, carrier_id,
    min(load_date) AS first_observed_date, max(load_date) AS last_observed_date, 1 AS is_active
FROM stg_load_freight
WHERE is_clean = 1
GROUP BY carrier_id
UNION ALL
SELECT -1, 'UNKNOWN', NULL, NULL, 0
