"""Jobs that build and write tables from a folder of input tables, and report on the results.

Without an ``output_dir`` they write to a scratch folder, which makes them dry runs.
"""

from pyspark.sql import DataFrame, SparkSession

from coldlane.plans.layers import store_layer
from coldlane.plans.phases import Phase, get_layer_tables
from coldlane.plans.run import WarehouseRun
from coldlane.quality import gates
from coldlane.quality.measures import compute_control_totals
from coldlane.sources.raw_layer import MasterFiles
from coldlane.sources.store import TableStore
from coldlane.warehouse.exceptions import RESOLUTION_COLUMNS
from coldlane.warehouse.facts import CUSTOMER_FIGURE_COLUMNS, LINE_COLUMNS
from coldlane.warehouse.model import Warehouse

# Quality columns of a staged line, used by the sales fact and the data quality exceptions.
_LINE_QUALITY_COLUMNS = (
    "is_clean duplicate_count duplicate_key invalid_quantity missing_load_id".split()
)

# Sales fact columns used by the monthly aggregates and their quality gate.
_SALES_AGGREGATION_COLUMNS = (
    "load_id item_id customer_key customer_id customer_hq_id status_code product_key ship_date qty"
    " revenue contract_fob total_variance no_match negative_variance"
).split()

# Sales fact columns used by the reports and their upstream aggregates and exceptions.
_SALES_REPORT_COLUMNS = [
    *CUSTOMER_FIGURE_COLUMNS,
    *"item_id product_key ship_date_key actual_fob contract_fob".split(),
]


def warehouse_run_from_masters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the whole warehouse and return the control totals of its tables."""
    run = WarehouseRun(MasterFiles(spark, data_dir), TableStore.at(spark, output_dir))
    run.run()
    return run.table_totals()


def build_staging_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five staging tables and check that no raw row was dropped."""
    warehouse = Warehouse.over(spark, data_dir)
    store_layer(warehouse, TableStore.at(spark, output_dir), Phase.STAGING)
    return gates.staging_gate(warehouse)


def build_dimension_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven dimensions and check each for its default member and unique keys."""
    warehouse = Warehouse.over(spark, data_dir)
    store_layer(warehouse, TableStore.at(spark, output_dir), Phase.DIMENSIONS)
    return gates.dimension_gate(warehouse)


def build_fact_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and validate the three facts, and report their contract tiers and unresolved keys."""
    warehouse = Warehouse.over(spark, data_dir)
    store_layer(warehouse, TableStore.at(spark, output_dir), Phase.FACTS)
    gates.validate_facts(warehouse)
    return gates.fact_gate(warehouse)


def build_calculation_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four monthly aggregates and reconcile their totals with the facts."""
    warehouse = Warehouse.over(spark, data_dir)
    warehouse.share(
        "fact_load_freight", fact_sales_order_line=_SALES_AGGREGATION_COLUMNS
    )
    store_layer(warehouse, TableStore.at(spark, output_dir), Phase.CALCULATIONS)
    return gates.calculation_gate(warehouse)


def exc_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five exception tables and the combined exception log, and return the log."""
    warehouse = Warehouse.over(spark, data_dir)
    # A single shuffle on the line key yields both the clean lines and the duplicates.
    warehouse.share(
        "stg_load_freight", stg_sales_order_line=[*LINE_COLUMNS, *_LINE_QUALITY_COLUMNS]
    )
    warehouse.share("keyed_line_exceptions")
    store_layer(warehouse, TableStore.at(spark, output_dir), Phase.EXCEPTIONS)
    return warehouse.exc_master.drop(*RESOLUTION_COLUMNS)


def export_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each of the seven reports as Parquet under its name, and return the control totals."""
    warehouse = Warehouse.over(spark, data_dir)
    warehouse.share("fact_load_freight", fact_sales_order_line=_SALES_REPORT_COLUMNS)
    warehouse.share("calc_customer_performance", "exc_master")
    store_layer(warehouse, TableStore.at(spark, output_dir), Phase.REPORTS)
    return compute_control_totals(
        {report: warehouse.get(report) for report in get_layer_tables(Phase.REPORTS)}
    )
