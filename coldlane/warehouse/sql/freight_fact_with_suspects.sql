-- The clean loads and the unbilled ones.
SELECT load_id, ifnull(c.carrier_key, -1) AS carrier_key, l.carrier_id,
    ifnull(strftime(load_date, '%Y%m%d')::INT, -1) AS load_date_key, warehouse, charged, cost,
    margin, pallets, band, charge_suspect, (c.carrier_key IS NULL)::INT AS carrier_not_in_dim,
    is_clean
FROM stg_load_freight l
LEFT JOIN dim_carrier c ON c.carrier_id = l.carrier_id AND c.carrier_key > 0
WHERE dedup_rank = 1 AND is_clean + charge_suspect > 0
