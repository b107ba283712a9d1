"""Jobs for effective-dated price rules, computed from the input tables in a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldlane.pricing import dated_rules, matching
from coldlane.pricing.dated_warehouse import DatedPricingWarehouse
from coldlane.pricing.overlaps import count_overlaps, overlapping_rules
from coldlane.pricing.tier_mix import compute_tier_mix
from coldlane.sources.inputs import read_input
from coldlane.sources.store import TableStore
from coldlane.warehouse.model import Warehouse


def dated_contract_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every dated price rule with its date range and scope tier, flagging invalid rules."""
    return dated_rules.stage_rules(read_input(spark, data_dir, "dated_contracts"))


def dated_contract_book(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2025, 2, 28),
) -> DataFrame:
    """Write and return the rules that apply on or after ``as_of``, and archive expired rules."""
    rules = dated_contract_staging(spark, data_dir)
    contract_book = dated_rules.build_contract_book(
        rules, Warehouse.over(spark, data_dir), as_of
    )
    return dated_rules.store_contract_book(
        contract_book, TableStore.at(spark, output_dir)
    )


def contract_match_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price sales lines by customer and item, falling back to HQ and item, then HQ and commodity."""
    rules = dated_contract_staging(spark, data_dir)
    return matching.match_ignoring_dates(
        Warehouse.over(spark, data_dir).described_lines, rules
    )


def contract_match_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each sales line with the best rule effective on its ship date."""
    rules = dated_contract_staging(spark, data_dir)
    return matching.match_as_of_ship_date(
        Warehouse.over(spark, data_dir).described_lines, rules
    )


def contract_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of each scope, using the lowest price where rules overlap."""
    return matching.build_price_timeline(dated_contract_staging(spark, data_dir))


def contract_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules with the same scope and overlapping date ranges, which make the price ambiguous."""
    return overlapping_rules(dated_contract_staging(spark, data_dir))


def contract_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlaps per rule, for contract books with too many overlapping pairs to list."""
    return count_overlaps(dated_contract_staging(spark, data_dir))


def contract_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and variance for each dated rule tier, by customer and fiscal period."""
    warehouse = DatedPricingWarehouse.over(spark, data_dir)
    sales, _ = warehouse.get_all("fact_sales_order_line", "offers_by_date")
    return compute_tier_mix(
        sales, warehouse.dim_customer, warehouse.policy.fiscal_start_month
    )


def shipto_and_term_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with unknown ship-to locations and price rules that end before they start."""
    return dated_rules.find_location_and_term_exceptions(
        read_input(spark, data_dir, "order_lines"),
        read_input(spark, data_dir, "shipto_reference"),
        dated_contract_staging(spark, data_dir),
    )
