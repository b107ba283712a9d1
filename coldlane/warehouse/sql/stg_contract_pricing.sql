-- The contract sheet, translated to ids, ranked and flagged.
WITH translated AS (
    SELECT hq.canonical_name AS customer_hq_id, crop.canonical_name AS commodity_id,
        customer_hq, commodity,
        try_cast(regexp_replace(contract_fob, '[^0-9.]', '', 'g') AS DECIMAL(18, 6))
            AS contract_fob,
        upper(trim(customer_program_status, ' ')) AS contract_type,
        batch_id
    FROM contract_prices
    LEFT JOIN code_translations hq
        ON hq.code_kind = 'HQ' AND hq.source_text = upper(trim(customer_hq, ' '))
    LEFT JOIN code_translations crop
        ON crop.code_kind = 'COMMODITY' AND crop.source_text = upper(trim(commodity, ' '))
)
SELECT ifnull(customer_hq_id, 'NULL') || '|' || ifnull(commodity_id, 'NULL') AS contract_price_key,
    * EXCLUDE (batch_id),
    count(*) OVER copies AS duplicate_count,
    count(*) OVER (PARTITION BY customer_hq_id) AS scope_count,
    row_number() OVER (copies ORDER BY contract_fob IS NULL, batch_id, contract_fob, contract_type,
        customer_hq, commodity) AS dedup_rank,
    (customer_hq IS NOT NULL AND customer_hq_id IS NULL)::INT AS unmapped_hq,
    (commodity IS NOT NULL AND commodity_id IS NULL)::INT AS unmapped_commodity,
    (duplicate_count > 1)::INT AS duplicate_key,
    (contract_fob IS NULL)::INT AS missing_price,
    ifnull(contract_type NOT IN ('CONTRACT', 'COMMIT', 'OPEN MARKET'), true)::INT AS invalid_type,
    ifnull(contract_type = 'OPEN MARKET', false)::INT AS open_market,
    (dedup_rank = 1 AND customer_hq_id || commodity_id IS NOT NULL
        AND missing_price + open_market = 0)::INT AS is_clean,
    batch_id
FROM translated
WINDOW copies AS (PARTITION BY customer_hq_id, commodity_id)
