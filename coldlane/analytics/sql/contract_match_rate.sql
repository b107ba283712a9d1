-- How many of each contract customer's lines found a price.
SELECT customer_id, customer_hq_id, count(*) AS eligible_lines,
    count(contract_fob) AS matched_lines,
    eligible_lines - matched_lines AS no_match_lines, avg(1 - no_match) AS match_rate,
    ifnull(sum(revenue) FILTER (no_match = 1), 0) AS unmatched_revenue,
    sum(count(contract_fob)) OVER () / sum(count(*)) OVER () AS overall_match_rate
FROM fact_sales_order_line
WHERE status_code = 'CONTRACT'
GROUP BY customer_id, customer_hq_id
