"""Comparisons of realized prices against contract prices and order prices."""

from datetime import date

from pyspark.sql import DataFrame

from coldlane.functions.columns import label_by_threshold, named_columns
from coldlane.functions.dates import (
    MONTH_COLUMNS,
    date_literal,
    in_calendar,
    calendar_month_columns,
    reporting_period_conditions,
)
from coldlane.functions.decimals import safe_divide, subtract_amounts
from coldlane.functions.sales import pricing_result
from coldlane.operators.groups import with_group_totals
from coldlane.operators.lineage import materialize
from coldlane.warehouse.calculations import sales_measures
from coldlane.warehouse.dimensions import DEFAULT_KEY

AT_OR_ABOVE_CONTRACT = "total_variance >= 0"

# Minimum percentage of on-target lines for each rating.
RATING_FLOORS = {"Excellent": 90, "Good": 70, "Fair": 50}


def summarize_pricing_results(sales: DataFrame) -> DataFrame:
    """Aggregate sales by HQ, month and pricing result: above, at or below contract, or unpriced."""
    result_columns = named_columns(pricing_result=pricing_result("total_variance"))
    return (
        sales.filter(in_calendar("ship_date"))
        .groupBy(
            "customer_hq_id", *calendar_month_columns("ship_date"), *result_columns
        )
        .agg(*sales_measures())
    )


def compute_match_rates(sales: DataFrame) -> DataFrame:
    """Compute the contract price match rate for each contract customer and overall."""
    customer_rates = materialize(
        sales.filter("status_code = 'CONTRACT'")
        .groupBy("customer_id", "customer_hq_id")
        .agg(
            *named_columns(
                eligible_lines="count(*)",
                matched_lines="count_if(no_match = 0)",
                no_match_lines="sum(no_match)",
                match_rate=safe_divide("count_if(no_match = 0)", "count(*)"),
                unmatched_revenue="sum(IF(no_match = 1, revenue, 0))",
            )
        )
    )
    return with_group_totals(
        customer_rates,
        [],
        all_matched="sum(matched_lines)",
        all_eligible="sum(eligible_lines)",
    ).select(
        *customer_rates.columns,
        *named_columns(overall_match_rate=safe_divide("all_matched", "all_eligible")),
    )


def compute_target_ratings(
    sales: DataFrame, on_target: str = AT_OR_ABOVE_CONTRACT
) -> DataFrame:
    """Rate each known customer and each load by its share of priced lines that are on target.

    ``on_target`` is a SQL predicate on the columns of the sales fact table.
    """
    known_customer_id = f"IF(customer_key = {DEFAULT_KEY}, NULL, customer_id)"
    entity_counts = (
        sales.selectExpr(
            f"stack(2, 'Customer', {known_customer_id}, 'Load', load_id) AS (entity_type, entity_id)",
            "no_match = 0 AS is_matched",
            f"no_match = 0 AND ({on_target}) AS is_on_target",
        )
        .filter("entity_id IS NOT NULL")
        .groupBy("entity_type", "entity_id")
        .agg(
            *named_columns(
                line_count="count(*)",
                matched_lines="count_if(is_matched)",
                on_target_lines="count_if(is_on_target)",
            )
        )
    )
    percentage_expr = "100 * on_target_lines DIV nullif(matched_lines, 0)"
    return entity_counts.select(
        "*",
        *named_columns(
            on_target_pct=safe_divide("on_target_lines", "matched_lines"),
            rating=label_by_threshold(
                percentage_expr, {**RATING_FLOORS, "Below Target": 0}, "No Contract"
            ),
        ),
    )


def compute_period_totals(sales: DataFrame, report_date: date) -> DataFrame:
    """Compute year-to-date and rolling four- and eight-week sales for each known customer."""
    period_conditions = reporting_period_conditions(
        "ship_date", date_literal(report_date)
    )
    period_labels = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in period_conditions.items()
    )
    line_count, *amount_aggs = sales_measures()
    return (
        sales.filter(f"customer_key <> {DEFAULT_KEY}")
        .filter(" OR ".join(period_conditions.values()))
        .select("*", *named_columns(period_name=f"explode(array({period_labels}))"))
        .filter("period_name IS NOT NULL")
        .groupBy("customer_id", "period_name")
        .agg(
            line_count,
            *named_columns(load_count="count(DISTINCT load_id)"),
            *amount_aggs,
        )
    )


def summarize_price_adjustments(staged_lines: DataFrame) -> DataFrame:
    """Reconcile gross revenue at order price to net revenue after adjustments, by HQ and month."""
    monthly_totals = (
        staged_lines.filter("is_clean = 1 AND price IS NOT NULL")
        .filter(in_calendar("ship_date"))
        .groupBy("hq_name", *calendar_month_columns("ship_date"))
        .agg(
            *named_columns(
                line_count="count(*)",
                lowered_lines="count_if(actual_fob < price)",
                raised_lines="count_if(actual_fob > price)",
                gross_revenue="sum(price * qty)",
                net_revenue="sum(revenue)",
            )
        )
    )
    return monthly_totals.select(
        "hq_name",
        *MONTH_COLUMNS,
        "line_count",
        "lowered_lines",
        "raised_lines",
        "gross_revenue",
        *named_columns(
            adjustment_amount=subtract_amounts("net_revenue", "gross_revenue")
        ),
        "net_revenue",
    )
