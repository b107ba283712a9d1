"""Price, load and commodity analytics queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldlane.analytics import (
    commodities,
    estimates,
    lanes,
    loads,
    price_results,
    statements,
)
from coldlane.functions.freight import TRUCK_PALLET_CAPACITY
from coldlane.sources.inputs import read_input
from coldlane.warehouse import facts
from coldlane.warehouse.model import Warehouse


def pricing_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales above, at, below and without a contract price, by HQ and month."""
    return price_results.summarize_pricing_results(
        Warehouse.over(spark, data_dir).priced_lines
    )


def contract_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price match rate and unmatched revenue for each contract customer."""
    return price_results.compute_match_rates(
        Warehouse.over(spark, data_dir).priced_lines
    )


def on_target_rating(
    spark: SparkSession,
    data_dir: str,
    on_target: str = price_results.AT_OR_ABOVE_CONTRACT,
) -> DataFrame:
    """Rate each customer and each load by the share of its priced lines that are on target."""
    sales = Warehouse.over(spark, data_dir).fact_sales_order_line
    return price_results.compute_target_ratings(sales, on_target)


def customer_period_windows(
    spark: SparkSession, data_dir: str, report_date: date = date(2025, 1, 20)
) -> DataFrame:
    """Compute each customer's YTD and rolling four- and eight-week sales as of ``report_date``."""
    sales = Warehouse.over(spark, data_dir).fact_sales_order_line
    return price_results.compute_period_totals(sales, report_date)


def price_adjustment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross revenue at order price to net revenue, by HQ and month."""
    return price_results.summarize_price_adjustments(
        Warehouse.over(spark, data_dir).stg_sales_order_line
    )


def load_watch_list(
    spark: SparkSession, data_dir: str, target_pallets: int = TRUCK_PALLET_CAPACITY
) -> DataFrame:
    """Return loads with a negative freight margin or fewer pallets than the target."""
    return loads.build_load_watch_list(
        Warehouse.over(spark, data_dir).clean_loads, target_pallets
    )


def load_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price variance, freight margin and cost per case for each load."""
    warehouse = Warehouse.over(spark, data_dir)
    return loads.compute_load_profitability(
        warehouse.priced_lines, warehouse.clean_loads
    )


def hq_pallets_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average pallets per load by customer HQ and month."""
    warehouse = Warehouse.over(spark, data_dir)
    lines = facts.with_customer(
        warehouse.produce_lines, warehouse.stg_customer_reference
    )
    return loads.compute_avg_pallets_by_hq(lines, warehouse.clean_loads)


def shared_load_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ship-tos that share loads, directly or transitively."""
    return loads.find_truck_sharing_groups(read_input(spark, data_dir, "order_lines"))


def commodity_fiscal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and variance per fiscal quarter by commodity, group, category and total."""
    tables = Warehouse.over(spark, data_dir).get_all(
        "fact_sales_order_line", "product_hierarchy"
    )
    return commodities.build_fiscal_rollup(*tables)


def commodity_season_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each commodity's volume and price in its peak and off-peak months."""
    tables = Warehouse.over(spark, data_dir).get_all("priced_lines", "dim_commodity")
    return commodities.summarize_seasonal_sales(*tables)


def commodity_group_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed and sold commodities and items in each commodity group."""
    warehouse = Warehouse.over(spark, data_dir)
    tables = warehouse.get_all("produce_lines", "dim_product", "dim_commodity")
    return commodities.summarize_group_assortment(*tables)


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ship-tos, orders and loads per month to profile incoming data."""
    return estimates.estimate_monthly_distinct_counts(
        Warehouse.over(spark, data_dir).typed_lines
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per commodity and year as a benchmark for contracts."""
    return estimates.estimate_price_quantiles(
        Warehouse.over(spark, data_dir).commodity_lines
    )


def customer_fiscal_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled customer statements by fiscal period, with YTD and prior-year values."""
    warehouse = Warehouse.over(spark, data_dir).share("calc_customer_performance")
    return statements.build_fiscal_statements(
        warehouse.calc_customer_performance, warehouse.dim_customer, warehouse.policy
    )


def delivery_lane_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute truck utilization, cost per case and freight margin by warehouse and ship-to."""
    table_names = (
        "produce_lines",
        "clean_loads",
        "stg_customer_reference",
        "dim_shipto",
    )
    return lanes.compute_lane_costs(
        *Warehouse.over(spark, data_dir).get_all(*table_names)
    )
