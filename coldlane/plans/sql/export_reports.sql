-- The control totals of the seven reports.
WITH totals(table_name, row_count, revenue_sum, variance_sum) AS (
    SELECT 'rpt_fob_variance_detail', count(*), sum(revenue), sum(total_variance)
        FROM rpt_fob_variance_detail
    UNION ALL SELECT 'rpt_load_efficiency_by_shipto', count(*), sum(revenue), sum(total_variance)
        FROM rpt_load_efficiency_by_shipto
    UNION ALL SELECT 'rpt_exception_open', count(*), NULL, NULL FROM rpt_exception_open
    UNION ALL SELECT 'rpt_customer_scorecard', count(*), sum(revenue), sum(total_variance)
        FROM rpt_customer_scorecard
    UNION ALL SELECT 'rpt_executive_summary', count(*), sum(revenue), sum(total_variance)
        FROM rpt_executive_summary
    UNION ALL SELECT 'rpt_freight_performance', count(*), NULL, NULL FROM rpt_freight_performance
    UNION ALL SELECT 'rpt_exception_summary', count(*), NULL, NULL FROM rpt_exception_summary
)
SELECT * FROM totals
