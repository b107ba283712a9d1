-- Each clean rule with the number of overlapping pairs that it is part of.
SELECT contract_price_key, scope_tier, effective_date, expiration_date,
    count(paired_key) AS overlapping_rules
FROM dated_contract_staging
LEFT JOIN (SELECT unnest([key_a, key_b]) AS paired_key FROM contract_overlap_audit)
    ON paired_key = contract_price_key
WHERE is_clean = 1
GROUP BY ALL
