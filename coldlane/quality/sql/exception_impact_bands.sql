-- Pricing and freight losses per impact band.
WITH losses(exception_type, impact_band, party, impact) AS (
    SELECT exception_type, impact_band, customer_id, total_variance FROM exc_negative_fob_variance
    UNION ALL
    SELECT exception_type, impact_band, carrier_id, margin FROM exc_negative_freight_margin
)
SELECT exception_type, impact_band, count(*) AS exception_count,
    count(DISTINCT party) AS party_count, sum(impact) AS total_impact, min(impact) AS worst_impact,
    sum(impact) / sum(sum(impact)) OVER (PARTITION BY exception_type) AS impact_share
FROM losses
GROUP BY exception_type, impact_band
