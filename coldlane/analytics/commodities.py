"""Commodity sales analytics: hierarchy rollups, seasonality and assortment."""

from pyspark.sql import DataFrame

from coldlane.functions.columns import columns_except, named_columns, sum_columns
from coldlane.functions.dates import (
    FISCAL_START_MONTH,
    fiscal_columns,
    in_calendar,
    parse_month_list,
    calendar_month_columns,
)
from coldlane.functions.decimals import CASES_TOTAL, safe_divide
from coldlane.operators.joins import lookup
from coldlane.warehouse.calculations import filter_reportable_sales, sales_measures
from coldlane.warehouse.dimensions import DEFAULT_KEY, join_dimension

_FISCAL_QUARTER_COLUMNS = ["fiscal_year", "fiscal_quarter"]
_HIERARCHY_COLUMNS = ["commodity_category", "commodity_group", "commodity_id"]


def build_fiscal_rollup(
    sales: DataFrame, products: DataFrame, fiscal_start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Roll up sales for known customers and items by fiscal quarter and commodity hierarchy level.

    Lines are pre-aggregated by customer and commodity, so only the aggregated rows are expanded
    across the four grouping sets.
    """
    lines = filter_reportable_sales(sales, "customer_key", "product_key").drop(
        "commodity_id"
    )
    customer_totals = (
        lookup(lines, products, "product_key")
        .select("*", *calendar_month_columns("ship_date"))
        .select("*", *fiscal_columns(fiscal_start_month))
        .groupBy(*_FISCAL_QUARTER_COLUMNS, *_HIERARCHY_COLUMNS, "customer_key")
        .agg(*sales_measures())
    )
    grouping_sets = [
        _FISCAL_QUARTER_COLUMNS + _HIERARCHY_COLUMNS[:depth]
        for depth in range(len(_HIERARCHY_COLUMNS) + 1)
    ]
    level_expr = """CASE
        WHEN grouping(commodity_id) = 0 THEN 'commodity'
        WHEN grouping(commodity_group) = 0 THEN 'group'
        WHEN grouping(commodity_category) = 0 THEN 'category'
        ELSE 'total'
    END"""
    rollup = customer_totals.groupingSets(
        grouping_sets, *_FISCAL_QUARTER_COLUMNS, *_HIERARCHY_COLUMNS
    ).agg(
        *named_columns(rollup_level=level_expr),
        *sum_columns("line_count"),
        *named_columns(customer_count="count(DISTINCT customer_key)"),
        *sum_columns("cases", cast=CASES_TOTAL),
        *sum_columns("revenue", "total_variance"),
    )
    leading_columns = [*_FISCAL_QUARTER_COLUMNS, "rollup_level"]
    return rollup.select(*leading_columns, *columns_except(rollup, *leading_columns))


def summarize_seasonal_sales(sales: DataFrame, dim_commodity: DataFrame) -> DataFrame:
    """Summarize each commodity's volume and price in its peak and off-peak months."""
    monthly_sales = (
        sales.filter("commodity_id IS NOT NULL")
        .filter(in_calendar("ship_date"))
        .groupBy("commodity_id", *named_columns(calendar_month="month(ship_date)"))
        .agg(*sales_measures())
    )
    season_expr = """CASE
        WHEN size(peak_months) = 0 THEN 'Unknown'
        WHEN array_contains(peak_months, calendar_month) THEN 'Peak'
        ELSE 'OffPeak'
    END"""
    return (
        join_dimension(
            monthly_sales,
            dim_commodity,
            "commodity_id",
            "commodity_key",
            "seasonality_window",
        )
        .withColumn("peak_months", parse_month_list("seasonality_window"))
        .groupBy("commodity_id", *named_columns(season=season_expr))
        .agg(
            *sum_columns("line_count"),
            *sum_columns("cases", cast=CASES_TOTAL),
            *sum_columns("revenue", "total_variance"),
        )
        .withColumn("avg_actual_fob", safe_divide("revenue", "cases"))
    )


def summarize_group_assortment(
    lines: DataFrame, dim_product: DataFrame, dim_commodity: DataFrame
) -> DataFrame:
    """Count the listed and sold commodities and items in each commodity group."""
    item_revenue = lines.groupBy("item_id").agg(*sum_columns("revenue"))
    commodity_totals = (
        dim_product.filter(f"product_key <> {DEFAULT_KEY}")
        .join(item_revenue, "item_id", "left")
        .groupBy("commodity_key")
        .agg(
            *named_columns(items="count(*)", sold_items="count(revenue)"),
            *sum_columns("revenue"),
        )
    )
    return (
        dim_commodity.filter(f"commodity_key <> {DEFAULT_KEY}")
        .join(commodity_totals, "commodity_key", "left")
        .groupBy("commodity_group")
        .agg(
            *named_columns(
                commodity_count="count(*)",
                sold_commodities="count(revenue)",
                item_count="coalesce(sum(items), 0)",
                sold_items="coalesce(sum(sold_items), 0)",
                revenue="coalesce(sum(revenue), 0)",
            )
        )
    )
