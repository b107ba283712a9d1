-- Each line's best candidate, whatever its term.
SELECT DISTINCT ON (sales_id, load_id, item_id) * EXCLUDE (in_force)
FROM line_candidates
ORDER BY tier_number, contract_fob, contract_price_key
