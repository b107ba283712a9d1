"""Data quality reports, computed from the input tables in a directory."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.quality import audits, profiles, scores
from coldlane.quality.reconciliation import reconcile
from coldlane.warehouse.facts import CUSTOMER_FIGURE_COLUMNS, LINE_COLUMNS
from coldlane.warehouse.model import Warehouse


def line_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sales lines and their clean revenue by ``is_clean``, delivery mode and program status."""
    return profiles.profile_lines(Warehouse.over(spark, data_dir).stg_sales_order_line)


def freight_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile loads by delivery mode and billing status."""
    return profiles.profile_loads(Warehouse.over(spark, data_dir).stg_load_freight)


def contract_translation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contract sheet's HQ code and commodity name mappings, including unmapped values."""
    return profiles.profile_translations(
        Warehouse.over(spark, data_dir).stg_contract_pricing
    )


def commodity_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by commodity and by unit of measure, with unmapped and non-produce counts."""
    return profiles.profile_products(Warehouse.over(spark, data_dir).stg_product_master)


def customer_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile customers by status, counting inactive accounts and contract customers without an HQ."""
    return profiles.profile_customers(
        Warehouse.over(spark, data_dir).stg_customer_reference
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, item, load, commodity and date keys with no match in the referenced table."""
    return audits.find_orphan_keys(Warehouse.over(spark, data_dir))


def incomplete_member_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and items missing a status, HQ or commodity, and total the affected sales."""
    warehouse = Warehouse.over(spark, data_dir)
    tables = warehouse.get_all("fact_sales_order_line", "dim_customer", "dim_product")
    return audits.find_incomplete_members(*tables)


def contract_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate price entries in the contract sheet, with their financial exposure."""
    warehouse = Warehouse.over(spark, data_dir)
    prices, sales = warehouse.get_all("stg_contract_pricing", "described_lines")
    return audits.find_conflicting_sheet_prices(prices, sales)


def fiscal_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fiscal quarter's days, and those with sales lines, loads or only one of the two."""
    warehouse = Warehouse.over(spark, data_dir)
    return audits.compute_fiscal_coverage(
        warehouse.dim_date, warehouse.typed_lines, warehouse.typed_loads
    )


def missing_contract_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing HQ and commodity prices for contract customers' sales, with the affected revenue."""
    return scores.find_contract_gaps(Warehouse.over(spark, data_dir).line_exceptions)


def exception_impact_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pricing and freight losses by impact band."""
    warehouse = Warehouse.over(spark, data_dir)
    return scores.summarize_impact_bands(
        warehouse.line_exceptions, warehouse.exc_negative_freight_margin
    )


def batch_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ingested batch by the exceptions logged for its rows."""
    return scores.score_batches(Warehouse.over(spark, data_dir).exc_master)


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight reconciliation checks, from the raw tables through to the exception log."""
    warehouse = Warehouse.over(spark, data_dir)
    quality_flags = ("is_clean", "duplicate_key", "invalid_quantity", "missing_load_id")
    line_columns = [*LINE_COLUMNS, "duplicate_count", *quality_flags]
    warehouse.share(
        "stg_load_freight", "stg_product_master", stg_sales_order_line=line_columns
    )
    sales_columns = [*CUSTOMER_FIGURE_COLUMNS, "excess_sales_profit"]
    return reconcile(warehouse.share(fact_sales_order_line=sales_columns))
