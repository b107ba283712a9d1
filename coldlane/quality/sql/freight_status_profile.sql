-- Staged loads per mode and billing status.
SELECT mode_clean, freight_status, count(*) AS load_rows, sum(is_clean)::BIGINT AS clean_rows,
    sum(charge_suspect)::BIGINT AS suspect_rows, sum(charged)::DECIMAL(28, 4) AS charged,
    sum(cost)::DECIMAL(28, 4) AS cost,
    (sum(count(*)) OVER (PARTITION BY mode_clean))::BIGINT AS mode_rows
FROM stg_load_freight
GROUP BY mode_clean, freight_status
