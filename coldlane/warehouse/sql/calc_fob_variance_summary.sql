-- Volume, weighted prices and variance per known customer, known product and month.
SELECT customer_key, customer_id, customer_hq_id, status_code, product_key, item_id, calendar_year,
    calendar_month,
    count(*) AS line_count,
    count(contract_fob) AS matched_lines,
    count(*) FILTER (no_match = 1) AS no_match_lines,
    count(*) FILTER (negative_variance = 1) AS negative_variance_lines,
    sum(qty)::DECIMAL(28, 4) AS cases,
    sum(revenue) AS revenue,
    ifnull(sum(qty) FILTER (no_match = 0), 0)::DECIMAL(28, 4) AS matched_cases,
    sum(revenue) / sum(qty) AS avg_actual_fob,
    sum(contract_fob::DECIMAL(38, 6) * qty) / sum(qty) FILTER (no_match = 0) AS avg_contract_fob,
    sum(total_variance) AS total_variance,
    sum(total_variance) / sum(qty) FILTER (no_match = 0) AS variance_per_case
FROM calendar_sales
WHERE customer_key > 0 AND product_key > 0
GROUP BY ALL
