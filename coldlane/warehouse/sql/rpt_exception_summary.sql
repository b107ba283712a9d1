-- Exceptions per type, in display order.
SELECT exception_type, severity, owner_domain, resolution_status, count(*) AS exception_count,
    count(financial_impact) AS with_impact, exception_count - with_impact AS without_impact,
    sum(ifnull(financial_impact, 0)) AS total_impact,
    min(ifnull(financial_impact, 0)) AS min_impact,
    max(ifnull(financial_impact, 0)) AS max_impact,
    (row_number() OVER (ORDER BY severity, count(*) DESC, exception_type))::INT AS display_order
FROM exc_master
GROUP BY exception_type, severity, owner_domain, resolution_status
