"""Eight end-to-end reconciliation checks across the warehouse layers."""

from pyspark.sql import DataFrame

from coldlane.functions.decimals import subtract_amounts
from coldlane.operators.joins import union_all
from coldlane.quality.measures import (
    TOLERANCE,
    compute_metrics,
    merge_metrics,
    check_status,
)
from coldlane.warehouse.dimensions import DEFAULT_KEY, SURROGATE_KEYS
from coldlane.warehouse.model import Warehouse

_PASS_CONDITION = f"""CASE check_name
    WHEN 'revenue' THEN abs(revenue_gap) < {TOLERANCE}
    WHEN 'exceptions_populated' THEN output_count > 0
    WHEN 'excess_profit' THEN output_count = 0
    ELSE input_count = output_count
END"""


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return one row per check, computing source and target metrics from their respective layers.

    Unbilled loads are included in the expected count but excluded from the freight fact, so that
    check reports ``INVESTIGATE`` until they are billed. The revenue check does the same until
    mistyped years are corrected.
    """
    customer_performance, exception_log, *dimensions = warehouse.get_all(
        "calc_customer_performance", "exc_master", *SURROGATE_KEYS
    )
    lines = warehouse.stg_sales_order_line
    loads = warehouse.stg_load_freight
    sales = warehouse.fact_sales_order_line
    row_count = "count(*)"
    expected_load_count = (
        "count_if(dedup_rank = 1 AND (is_clean = 1 OR charge_suspect = 1))"
    )
    known_customer_revenue = (
        f"coalesce(sum(IF(customer_key <> {DEFAULT_KEY}, revenue, NULL)), 0)"
    )
    default_members = union_all(
        dimension.filter(f"{key} = {DEFAULT_KEY}").selectExpr(f"'{key}' AS key_name")
        for dimension, key in zip(dimensions, SURROGATE_KEYS.values(), strict=True)
    )
    metric_dfs = [
        compute_metrics(
            "raw_to_staging_sales",
            warehouse.input("order_lines"),
            input_count=row_count,
        ),
        compute_metrics("raw_to_staging_sales", lines, output_count=row_count),
        compute_metrics(
            "raw_to_staging_freight",
            warehouse.input("freight_loads"),
            input_count=row_count,
        ),
        compute_metrics("raw_to_staging_freight", loads, output_count=row_count),
        compute_metrics(
            "staging_to_fact_sales", warehouse.produce_lines, input_count=row_count
        ),
        compute_metrics("staging_to_fact_sales", sales, output_count=row_count),
        compute_metrics(
            "staging_to_fact_freight", loads, input_count=expected_load_count
        ),
        compute_metrics(
            "staging_to_fact_freight",
            warehouse.fact_load_freight,
            output_count=row_count,
        ),
        compute_metrics(
            "default_members",
            default_members,
            input_count=f"{len(SURROGATE_KEYS)}L",
            output_count="count(DISTINCT key_name)",
        ),
        compute_metrics("revenue", sales, in_fact=known_customer_revenue),
        compute_metrics(
            "revenue", customer_performance, in_calculation=known_customer_revenue
        ),
        compute_metrics("exceptions_populated", sales, input_count=row_count),
        compute_metrics("exceptions_populated", exception_log, output_count=row_count),
        compute_metrics(
            "excess_profit",
            sales,
            input_count="count(total_variance)",
            output_count="count_if(total_variance IS NOT NULL"
            " AND NOT excess_sales_profit <=> total_variance)",
        ),
    ]
    return (
        merge_metrics(metric_dfs, "check_name")
        .withColumn("revenue_gap", subtract_amounts("in_fact", "in_calculation"))
        .select(
            "check_name", "input_count", "output_count", check_status(_PASS_CONDITION)
        )
    )
