"""Quality gates that validate each warehouse layer before downstream layers use it."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coldlane.functions.columns import named_columns
from coldlane.functions.decimals import AMOUNT, subtract_amounts
from coldlane.functions.sales import LINE_KEY
from coldlane.operators.joins import union_all
from coldlane.quality.measures import (
    TOLERANCE,
    compute_metrics,
    merge_metrics,
    check_status,
)
from coldlane.warehouse.dimensions import DEFAULT_KEY, SURROGATE_KEYS
from coldlane.warehouse.model import Warehouse

log = logging.getLogger(__name__)

STAGED_INPUTS = {
    "stg_sales_order_line": "order_lines",
    "stg_load_freight": "freight_loads",
    "stg_contract_pricing": "contract_prices",
    "stg_product_master": "product_master",
    "stg_customer_reference": "customer_reference",
}

FACT_GRAINS = {
    "fact_load_freight": ("load_id",),
    "fact_contract_price": ("customer_hq_id", "commodity_id"),
    "fact_sales_order_line": LINE_KEY,
}


class FactValidationError(RuntimeError):
    """Raised when a fact table violates an invariant, making downstream metrics incorrect."""


def staging_gate(warehouse: Warehouse) -> DataFrame:
    """Check that each staging table retains all raw rows, and count its clean and duplicate rows."""
    raw_metrics = [
        compute_metrics(table, warehouse.input(source), raw_rows="count(*)")
        for table, source in STAGED_INPUTS.items()
    ]
    staged_metrics = [
        compute_metrics(
            table,
            warehouse.get(table),
            staged_rows="count(*)",
            clean_rows="count_if(is_clean = 1)",
            duplicate_rows="count_if(duplicate_key = 1)",
        )
        for table in STAGED_INPUTS
    ]
    return merge_metrics(raw_metrics + staged_metrics, "table_name").select(
        "*", check_status("staged_rows >= raw_rows")
    )


def dimension_gate(warehouse: Warehouse) -> DataFrame:
    """Check that each dimension has a default member, at least one other member and unique keys."""
    metrics = union_all(
        compute_metrics(
            table,
            warehouse.get(table),
            row_count="count(*)",
            distinct_keys=f"count(DISTINCT {key})",
            min_key=f"CAST(min({key}) AS BIGINT)",
            max_key=f"CAST(max({key}) AS BIGINT)",
        )
        for table, key in SURROGATE_KEYS.items()
    )
    pass_condition = (
        f"min_key = {DEFAULT_KEY} AND row_count > 1 AND distinct_keys = row_count"
    )
    return metrics.withColumnRenamed("label", "table_name").select(
        "*", check_status(pass_condition)
    )


def validate_facts(warehouse: Warehouse) -> None:
    """Raise :class:`FactValidationError` on duplicate keys or excess profit that differs from variance.

    Log a warning if a fact table is empty or no sales line has a contract price.
    """
    grain_metrics = [
        compute_metrics(
            table,
            warehouse.get(table).groupBy(*grain).count(),
            keys="count(*)",
            repeated_keys="count_if(count > 1)",
        )
        for table, grain in FACT_GRAINS.items()
    ]
    pricing_metrics = compute_metrics(
        "fact_sales_order_line",
        warehouse.fact_sales_order_line,
        priced_lines="count(contract_fob)",
        wrong_profits="count_if(NOT excess_sales_profit <=> total_variance)",
    )
    for row in merge_metrics([*grain_metrics, pricing_metrics], "table").collect():
        if row.repeated_keys:
            raise FactValidationError(
                f"{row.table} has {row.repeated_keys} repeated keys"
            )
        if row.wrong_profits:
            raise FactValidationError(
                f"excess profit differs from variance on {row.wrong_profits} lines"
            )
        if row.keys == 0:
            log.warning("%s is empty", row.table)
        elif row.priced_lines == 0:
            log.warning("no sales line found a contract; check the code translations")


def fact_gate(warehouse: Warehouse) -> DataFrame:
    """Count total rows and rows referencing a default member, by fact table and contract tier."""
    tiers_and_keys = {
        "fact_load_freight": ("'None'", "carrier_key"),
        "fact_contract_price": ("match_tier", "commodity_key"),
        "fact_sales_order_line": ("match_tier", "customer_key, product_key"),
    }
    fact_rows = union_all(
        warehouse.get(table).select(
            *named_columns(table_name=f"'{table}'", match_tier=tier_expr),
            *named_columns(unresolved=f"{DEFAULT_KEY} IN ({foreign_keys})"),
        )
        for table, (tier_expr, foreign_keys) in tiers_and_keys.items()
    )
    return fact_rows.groupBy("table_name", "match_tier").agg(
        *named_columns(row_count="count(*)", unresolved_rows="count_if(unresolved)")
    )


def calculation_gate(warehouse: Warehouse) -> DataFrame:
    """Check that the monthly aggregates of each measure reconcile with the fact tables.

    Allocated margin may be below the fact total, because unknown customers' shares are not allocated.
    """
    sales = warehouse.fact_sales_order_line
    loads = warehouse.fact_load_freight
    customer_performance = warehouse.calc_customer_performance
    comparisons = {
        "revenue": (
            sales.filter(f"customer_key <> {DEFAULT_KEY}"),
            "revenue",
            customer_performance,
            "revenue",
        ),
        "fob_variance": (
            sales,
            "total_variance",
            warehouse.calc_fob_variance_summary,
            "total_variance",
        ),
        "freight_margin": (loads, "margin", warehouse.calc_freight_summary, "margin"),
        "allocated_margin": (loads, "margin", customer_performance, "allocated_margin"),
    }
    sum_template = f"CAST(coalesce(sum({{}}), 0) AS {AMOUNT})"
    metric_dfs = []
    for name, (
        fact,
        fact_column,
        calculation,
        calculation_column,
    ) in comparisons.items():
        metric_dfs.append(
            compute_metrics(name, fact, in_fact=sum_template.format(fact_column))
        )
        metric_dfs.append(
            compute_metrics(
                name,
                calculation,
                in_calculation=sum_template.format(calculation_column),
            )
        )
    return (
        merge_metrics(metric_dfs, "measure")
        .withColumn("excess", subtract_amounts("in_calculation", "in_fact"))
        .select(
            "measure",
            col("in_fact").cast("double").alias("fact_total"),
            col("in_calculation").cast("double").alias("calc_total"),
            check_status(
                f"IF(measure = 'allocated_margin', excess, abs(excess)) < {TOLERANCE}"
            ),
        )
    )


def non_empty_gate(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Check that each table has rows, since an empty table usually indicates a faulty rule."""
    counts = union_all(
        compute_metrics(name, warehouse.get(name), row_count="count(*)")
        for name in tables
    )
    return counts.withColumnRenamed("label", "table_name").select(
        "*", check_status("row_count > 0")
    )
