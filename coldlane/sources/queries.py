"""Derive master data from the sales lines when no maintained master tables are available."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.sources import loaders
from coldlane.sources.csv_exports import blank_to_null
from coldlane.sources.inputs import read_input


def derive_customer_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer master with one row per distinct account, HQ and status combination."""
    lines_df = blank_to_null(read_input(spark, data_dir, "order_lines"))
    return loaders.build_customer_master(loaders.distinct_accounts(lines_df)).drop(
        "source_system"
    )


def derive_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product master with one row per distinct item, commodity name and product name."""
    lines_df = blank_to_null(read_input(spark, data_dir, "order_lines"))
    return loaders.product_master(loaders.distinct_items(lines_df)).drop(
        "source_system"
    )
