"""Profile the staging tables to locate data quality issues."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.columns import columns_except, named_columns, sum_columns


def _flag_counts(**flag_by_name: str) -> list[Column]:
    """Build aggregates for ``row_count`` and, per keyword, the number of rows with that flag set."""
    count_exprs = {name: f"sum({flag})" for name, flag in flag_by_name.items()}
    return named_columns(row_count="count(*)", **count_exprs)


def _unpivot_attributes(df: DataFrame, *attributes: str) -> DataFrame:
    """Unpivot ``attributes`` into ``attribute`` and ``attribute_value``, keeping all input columns."""
    stack_args = ", ".join(f"'{name}', CAST({name} AS STRING)" for name in attributes)
    stack_expr = (
        f"stack({len(attributes)}, {stack_args}) AS (attribute, attribute_value)"
    )
    return df.selectExpr("*", stack_expr)


def profile_lines(staged_lines: DataFrame) -> DataFrame:
    """Profile sales lines by ``is_clean`` and by raw delivery mode and program status values."""
    attributes = ("is_clean", "mode_of_delivery", "customer_program_status")
    preaggregated = staged_lines.groupBy(*attributes).agg(
        *_flag_counts(
            clean_rows="is_clean",
            duplicate_rows="duplicate_key",
            invalid_quantity_rows="invalid_quantity",
            missing_load_rows="missing_load_id",
        ),
        *named_columns(clean_revenue="sum(IF(is_clean = 1, revenue, NULL))"),
    )
    return (
        _unpivot_attributes(preaggregated, *attributes)
        .groupBy("attribute", "attribute_value")
        .agg(*sum_columns(*columns_except(preaggregated, *attributes)))
    )


def profile_loads(staged_loads: DataFrame) -> DataFrame:
    """Profile loads by delivery mode and billing status to identify unbilled deliveries."""
    status_totals = staged_loads.groupBy("mode_clean", "freight_status").agg(
        *named_columns(
            load_rows="count(*)",
            clean_rows="sum(is_clean)",
            suspect_rows="sum(charge_suspect)",
        ),
        *sum_columns("charged", "cost"),
    )
    mode_window = Window.partitionBy("mode_clean")
    return status_totals.withColumn("mode_rows", F.sum("load_rows").over(mode_window))


def profile_translations(staged_prices: DataFrame) -> DataFrame:
    """Profile how the contract sheet's raw HQ codes and commodity names map to canonical values."""
    return (
        staged_prices.selectExpr(
            "*",
            "stack(2, 'HQ', customer_hq, customer_hq_id, 'COMMODITY', commodity, commodity_id)"
            " AS (code_kind, raw_text, canonical_name)",
        )
        .groupBy("code_kind", "raw_text", "canonical_name")
        .agg(
            *_flag_counts(
                unmapped_rows="IF(code_kind = 'HQ', unmapped_hq, unmapped_commodity)",
                duplicate_rows="duplicate_key",
                clean_rows="is_clean",
            )
        )
    )


def profile_products(staged_products: DataFrame) -> DataFrame:
    """Profile item records by mapped commodity and by unit of measure."""
    row_count, *flag_counts = _flag_counts(
        unmapped_rows="missing_commodity",
        non_produce_rows="non_produce",
        unexpected_uom_rows="unexpected_uom",
        clean_rows="is_clean",
    )
    return (
        _unpivot_attributes(staged_products, "commodity_id", "unit_of_measure")
        .groupBy("attribute", "attribute_value")
        .agg(
            row_count,
            *named_columns(item_count="count(DISTINCT item_id)"),
            *flag_counts,
        )
    )


def profile_customers(staged_customers: DataFrame) -> DataFrame:
    """Profile customer records by status. A customer with multiple statuses is counted under each."""
    row_count, *flag_counts = _flag_counts(
        clean_rows="is_clean",
        duplicate_rows="duplicate_key",
        inactive_rows="inactive",
        invalid_status_rows="invalid_status",
        contract_without_hq_rows="contract_without_hq",
    )
    return staged_customers.groupBy("customer_status").agg(
        row_count,
        *named_columns(customer_count="count(DISTINCT customer_id)"),
        *flag_counts,
    )
