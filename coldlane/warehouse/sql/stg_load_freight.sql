-- Every classified load, ranked among its copies and flagged.
SELECT * EXCLUDE (batch_id),
    count(*) OVER copies AS duplicate_count,
    row_number() OVER (copies ORDER BY charged IS NULL OR cost IS NULL OR pallets IS NULL,
        charged DESC, batch_id, carrier_id, load_date, cost, pallets, warehouse) AS dedup_rank,
    (duplicate_count > 1)::INT AS duplicate_key,
    (carrier_id IS NULL)::INT AS missing_carrier,
    (load_date IS NULL)::INT AS missing_date,
    (cost IS NULL)::INT AS missing_cost,
    (delivery_mode IS NULL)::INT AS unknown_mode,
    (mode_clean <> 'FOB' AND ifnull(charged = 0, true))::INT AS charge_suspect,
    ifnull(pallets = 0, true)::INT AS missing_pallets,
    ifnull(pallets > 24, false)::INT AS overfilled,
    ifnull(pallets < 18, false)::INT AS underutilized,
    ifnull(margin < 0, false)::INT AS negative_margin,
    (load_id IS NOT NULL AND pallets IS NOT NULL
        AND missing_carrier + missing_date + missing_cost + duplicate_key + charge_suspect = 0)::INT
        AS is_clean,
    batch_id
FROM freight_classification
WINDOW copies AS (PARTITION BY load_id)
