-- Each line's best candidate among those in force on its ship date.
SELECT DISTINCT ON (sales_id, load_id, item_id) * EXCLUDE (in_force)
FROM line_candidates
WHERE in_force
ORDER BY tier_number, contract_fob, contract_price_key
