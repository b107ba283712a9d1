-- Each code and spelling on the contract sheet with its translation.
SELECT code_kind, raw_text, canonical_name, count(*) AS row_count,
    sum(unmapped)::BIGINT AS unmapped_rows, sum(duplicate_key)::BIGINT AS duplicate_rows,
    sum(is_clean)::BIGINT AS clean_rows
FROM (
    SELECT *, unnest(['HQ', 'COMMODITY']) AS code_kind,
    unnest([customer_hq, commodity]) AS raw_text,
        unnest([customer_hq_id, commodity_id]) AS canonical_name,
        unnest([unmapped_hq, unmapped_commodity]) AS unmapped
    FROM stg_contract_pricing
)
GROUP BY ALL
