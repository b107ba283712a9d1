"""Entry points that each compute one warehouse table from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.sources import loaders
from coldlane.sources.csv_exports import blank_to_null
from coldlane.warehouse import staging
from coldlane.warehouse.facts import CUSTOMER_FIGURE_COLUMNS
from coldlane.warehouse.model import Warehouse


def stg_sales_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales lines with date, price, revenue, duplicate count and quality flags."""
    return Warehouse.over(spark, data_dir).stg_sales_order_line


def freight_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loads with delivery mode, billing status, margin and utilization band."""
    return Warehouse.over(spark, data_dir).freight_classification


def stg_load_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loads with classification, duplicate rank and quality flags."""
    return Warehouse.over(spark, data_dir).stg_load_freight


def stg_contract_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract sheet rows with mapped IDs, rank and quality flags."""
    return Warehouse.over(spark, data_dir).stg_contract_pricing


def stg_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item records with commodity, non-produce flag, duplicate rank and quality flags."""
    return Warehouse.over(spark, data_dir).stg_product_master


def stg_customer_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer records with normalized status, duplicate rank and quality flags."""
    return Warehouse.over(spark, data_dir).stg_customer_reference


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with fiscal periods and year-to-date and rolling-week flags."""
    return Warehouse.over(spark, data_dir).dim_date


def dim_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer status with its active customer count."""
    return Warehouse.over(spark, data_dir).dim_customer_status


def dim_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per commodity with its group, category and peak months."""
    return Warehouse.over(spark, data_dir).dim_commodity


def dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per carrier found in clean loads, with its first and last load dates."""
    return Warehouse.over(spark, data_dir).dim_carrier


def dim_shipto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivery location."""
    return Warehouse.over(spark, data_dir).dim_shipto


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item with its commodity key."""
    return Warehouse.over(spark, data_dir).dim_product


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer account with its HQ and status."""
    return Warehouse.over(spark, data_dir).dim_customer


def fact_load_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clean load with carrier and date keys, margin and utilization band."""
    return Warehouse.over(spark, data_dir).fact_load_freight


def freight_fact_with_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freight fact plus loads with a missing or zero charge."""
    return Warehouse.over(spark, data_dir).freight_fact_with_suspects


def fact_contract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one open-ended contract price per HQ and commodity, with dimension keys."""
    return Warehouse.over(spark, data_dir).fact_contract_price


def fact_sales_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean produce lines with dimension keys, contract price and price variance."""
    return Warehouse.over(spark, data_dir).fact_sales_order_line


def legacy_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact for the legacy export, which backfills earlier history."""
    warehouse = Warehouse.over(spark, data_dir)
    raw_lines = loaders.raw_legacy_lines(
        blank_to_null(warehouse.input("legacy_order_lines"))
    )
    return warehouse.sales_fact_of(
        staging.clean_sales_lines(loaders.convert_legacy_to_order_lines(raw_lines))
    )


def calc_freight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load counts, pallets, freight charges, cost and margin per carrier and month."""
    return Warehouse.over(spark, data_dir).calc_freight_summary


def calc_load_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truck fill rates and unused pallet capacity per carrier and month."""
    return Warehouse.over(spark, data_dir).calc_load_utilization


def calc_fob_variance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue, weighted prices and variance per customer, product and month."""
    return Warehouse.over(spark, data_dir).calc_fob_variance_summary


def freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each load's freight margin and charge to its customers pro rata by cases."""
    return Warehouse.over(spark, data_dir).freight_allocation


def calc_customer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, price variance and allocated freight margin per customer and month."""
    return Warehouse.over(spark, data_dir).calc_customer_performance


def exc_missing_contract_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract customers' sales lines with no matching contract price."""
    return Warehouse.over(spark, data_dir).exc_missing_contract_pricing


def exc_negative_fob_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines sold below contract price, banded by loss amount."""
    return Warehouse.over(spark, data_dir).exc_negative_fob_variance


def exc_negative_freight_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads with a negative freight margin, banded by loss amount."""
    return Warehouse.over(spark, data_dir).exc_negative_freight_margin


def exc_missing_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with no commodity mapping and lines with no customer master record."""
    return Warehouse.over(spark, data_dir).exc_missing_mappings


def exc_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys, invalid quantities and missing load IDs found in staging."""
    return Warehouse.over(spark, data_dir).exc_data_quality


def rpt_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, variance, freight margin, utilization and month-over-month changes."""
    return Warehouse.over(spark, data_dir).rpt_executive_summary


def rpt_fob_variance_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price variance per customer, item and month, ranked by ascending variance."""
    return Warehouse.over(spark, data_dir).rpt_fob_variance_detail


def rpt_freight_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin, load utilization and performance tier per carrier and month."""
    return Warehouse.over(spark, data_dir).rpt_freight_performance


def rpt_exception_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exception counts and financial impact per type, with dashboard display order."""
    return Warehouse.over(spark, data_dir).rpt_exception_summary


def rpt_exception_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triage queue of all open, high-severity exceptions, ranked by largest loss."""
    return Warehouse.over(spark, data_dir).rpt_exception_open


def rpt_customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time and recent metrics, open exceptions, health tier and ranks per customer."""
    warehouse = Warehouse.over(spark, data_dir)
    return warehouse.share(
        fact_sales_order_line=CUSTOMER_FIGURE_COLUMNS
    ).rpt_customer_scorecard


def rpt_load_efficiency_by_shipto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract-priced lines with allocated freight cost and ship-to utilization metrics."""
    return (
        Warehouse.over(spark, data_dir)
        .share("priced_lines")
        .rpt_load_efficiency_by_shipto
    )
