"""Break down each customer's sales by contract pricing tier."""

from pyspark.sql import DataFrame

from coldlane.functions.columns import columns_except, named_columns, sum_columns
from coldlane.functions.dates import (
    FISCAL_START_MONTH,
    MONTH_COLUMNS,
    fiscal_columns,
    calendar_month_columns,
)
from coldlane.functions.sales import TIERS
from coldlane.operators.joins import lookup
from coldlane.warehouse.calculations import filter_reportable_sales


def compute_tier_mix(
    sales: DataFrame,
    dim_customer: DataFrame,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Aggregate line counts and variance per tier by customer and month, for known customers and products."""
    tier_conditions = {
        f"tier{tier.number}": f"match_tier = '{tier.label}'" for tier in TIERS
    }
    line_count_exprs = {
        f"{tier}_lines": f"count_if({condition})"
        for tier, condition in tier_conditions.items()
    }
    variance_exprs = {
        f"{tier}_variance": f"sum(IF({condition}, total_variance, NULL))"
        for tier, condition in tier_conditions.items()
    }
    monthly_totals = (
        filter_reportable_sales(sales, "customer_key", "product_key")
        .groupBy("customer_key", *calendar_month_columns("ship_date"))
        .agg(
            *named_columns(
                line_count="count(*)",
                **line_count_exprs,
                no_match_lines="sum(no_match)",
                **variance_exprs,
            ),
            *sum_columns("total_variance", "revenue"),
            *named_columns(unmatched_revenue="sum(IF(no_match = 1, revenue, 0))"),
        )
    )
    customers = dim_customer.select(
        "customer_key", "customer_id", "customer_name", "customer_hq_id", "status_code"
    )
    return lookup(monthly_totals, customers, "customer_key").select(
        *customers.columns,
        *MONTH_COLUMNS,
        *fiscal_columns(fiscal_start_month),
        *columns_except(monthly_totals, "customer_key", *MONTH_COLUMNS),
    )
