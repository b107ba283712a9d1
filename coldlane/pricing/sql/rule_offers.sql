-- Each clean rule once per tier whose two ids it names.
SELECT * FROM (
    SELECT unnest([1, 2, 3]) AS tier_number,
        unnest(['Tier1_CustomerItem', 'Tier2_HQItem', 'Tier3_HQCommodity']) AS match_tier,
        unnest([customer_id, customer_hq_id, customer_hq_id]) AS party_id,
        unnest([item_id, item_id, commodity_id]) AS product_id,
        contract_price_key, contract_fob, effective_date, expiration_date
    FROM dated_contract_staging
    WHERE is_clean = 1
)
WHERE party_id || product_id IS NOT NULL
