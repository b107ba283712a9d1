-- The variance summary with names and ranks.
SELECT calendar_year, calendar_month, customer_key, v.customer_id, customer_name, v.customer_hq_id,
    status_label, customer_region, customer_segment, product_key, v.item_id, item_description,
    pack_size, c.commodity_id, commodity_group, commodity_category, line_count, no_match_lines,
    negative_variance_lines, cases, matched_cases, revenue, avg_actual_fob, avg_contract_fob,
    variance_per_case, total_variance,
    rank() OVER (PARTITION BY calendar_year, calendar_month ORDER BY ifnull(total_variance, 0))
        AS rank_in_month,
    rank() OVER (PARTITION BY customer_key ORDER BY ifnull(total_variance, 0)) AS rank_in_customer
FROM calc_fob_variance_summary v
JOIN dim_customer USING (customer_key)
JOIN dim_customer_status USING (status_key)
JOIN dim_product USING (product_key)
JOIN dim_commodity c USING (commodity_key)
