"""Helpers for computing and comparing aggregate metrics across tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from coldlane.functions.columns import named_columns
from coldlane.functions.decimals import AMOUNT
from coldlane.operators.joins import union_all

# Monetary totals that differ by less than this are considered equal.
TOLERANCE = "0.01"


def compute_metrics(label: str, df: DataFrame, **aggregates: str | Column) -> DataFrame:
    """Return one row of ``aggregates`` tagged with ``label``, even if ``df`` is empty."""
    return df.agg(*named_columns(label=f"'{label}'", **aggregates))


def merge_metrics(metric_dfs: Iterable[DataFrame], label_column: str) -> DataFrame:
    """Merge metrics into one row per label. Inputs that share a label supply different columns."""
    combined_df = union_all(metric_dfs)
    agg_exprs = {
        column: f"max({column})" for column in combined_df.columns if column != "label"
    }
    return combined_df.groupBy(*named_columns(**{label_column: "label"})).agg(
        *named_columns(**agg_exprs)
    )


def check_status(pass_condition: str) -> Column:
    """Build a check's ``status`` column. Failures are flagged for review and do not stop the job."""
    return expr(f"IF({pass_condition}, 'PASS', 'INVESTIGATE') AS status")


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, plus revenue and variance totals where those columns exist."""

    def sum_or_null(df: DataFrame, column: str) -> str:
        return (
            f"CAST({f'sum({column})' if column in df.columns else 'NULL'} AS {AMOUNT})"
        )

    return union_all(
        compute_metrics(
            name,
            df,
            row_count="count(*)",
            revenue_sum=sum_or_null(df, "revenue"),
            variance_sum=sum_or_null(df, "total_variance"),
        )
        for name, df in tables.items()
    ).withColumnRenamed("label", "table_name")
