-- Every dated price rule, typed, ranked and flagged.
WITH typed AS (
    SELECT contract_price_key, customer_id, customer_hq_id, item_id, commodity_id,
        if(regexp_full_match(contract_fob_price, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
            try_cast(contract_fob_price AS DECIMAL(18, 6)), NULL) AS contract_fob,
        if(effective_date IS NULL, DATE '1900-01-01',
            try_cast(regexp_extract(effective_date, '^ *(\d{4}-\d{1,2}-\d{1,2})( |$)', 1) AS DATE))
            AS effective_date,
        if(expiration_date IS NULL, DATE '9999-12-31',
            try_cast(regexp_extract(expiration_date, '^ *(\d{4}-\d{1,2}-\d{1,2})( |$)', 1) AS DATE))
            AS expiration_date,
        upper(trim(contract_type, ' ')) AS contract_type, batch_id
    FROM dated_contracts
)
SELECT *,
    CASE
        WHEN customer_id || item_id IS NOT NULL THEN 'Tier1_CustomerItem'
        WHEN customer_hq_id || item_id IS NOT NULL THEN 'Tier2_HQItem'
        WHEN customer_hq_id || commodity_id IS NOT NULL THEN 'Tier3_HQCommodity'
        ELSE 'Unclassified'
    END AS scope_tier,
    row_number() OVER (PARTITION BY contract_price_key ORDER BY contract_fob IS NULL, batch_id,
        customer_id, customer_hq_id, item_id, commodity_id, contract_fob, effective_date,
        expiration_date, contract_type) AS dedup_rank,
    ifnull(effective_date > expiration_date, false)::INT AS inverted_dates,
    ifnull(dedup_rank = 1 AND contract_price_key IS NOT NULL AND contract_fob >= 0
        AND expiration_date - effective_date >= 0 AND scope_tier <> 'Unclassified'
        AND ifnull(contract_type, '') <> 'OPEN MARKET', false)::INT AS is_clean
FROM typed
