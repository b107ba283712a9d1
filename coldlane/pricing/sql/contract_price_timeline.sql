-- The best rule of each scope between the days on which a rule starts or stops, merged into runs.
WITH turns AS (
    SELECT DISTINCT match_tier, party_id, product_id,
        unnest([effective_date, expiration_date + 1]) AS day
    FROM rule_offers
), spans AS (
    SELECT *, lead(day) OVER in_time - 1 AS last_day, row_number() OVER in_time AS place
    FROM turns
    WINDOW in_time AS (PARTITION BY match_tier, party_id, product_id ORDER BY day)
), winners AS (
    SELECT DISTINCT ON (match_tier, party_id, product_id, day) *
    FROM spans
    JOIN rule_offers USING (match_tier, party_id, product_id)
    WHERE day BETWEEN effective_date AND expiration_date
    ORDER BY contract_fob, contract_price_key
), runs AS (
    SELECT *,
        place - row_number() OVER (PARTITION BY match_tier, contract_price_key ORDER BY day) AS run
    FROM winners
)
SELECT match_tier, party_id, product_id, min(day) AS valid_from, max(last_day) AS valid_to,
    contract_price_key, contract_fob
FROM runs
GROUP BY match_tier, party_id, product_id, contract_price_key, contract_fob, run
