-- Every two clean rules of one scope that share a day.
WITH rules AS (
    SELECT *, [customer_id, customer_hq_id, item_id, commodity_id] AS scope
    FROM dated_contract_staging
    WHERE is_clean = 1
)
SELECT a.contract_price_key AS key_a, b.contract_price_key AS key_b, a.scope_tier,
    greatest(a.effective_date, b.effective_date) AS overlap_start,
    least(a.expiration_date, b.expiration_date) AS overlap_end,
    (overlap_end - overlap_start + 1)::INT AS overlap_days,
    (b.contract_fob - a.contract_fob)::DECIMAL(19, 6) AS price_gap
FROM rules a
JOIN rules b ON a.scope IS NOT DISTINCT FROM b.scope AND a.contract_price_key < b.contract_price_key
WHERE overlap_start <= overlap_end
