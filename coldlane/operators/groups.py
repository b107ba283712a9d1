"""Group-level aggregates added to each row, without shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from coldlane.functions.columns import named_columns
from coldlane.operators.joins import lookup
from coldlane.operators.sizing import is_small


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    lookup_df: DataFrame | None = None,
    **aggregates: str
) -> DataFrame:
    """Add ``aggregates`` computed per ``key``, or over all rows if ``key`` is empty.

    Large inputs are aggregated and joined back, because a window would send a hot key to one task.
    This reads ``df`` twice, so it should be materialized or shared. ``lookup_df``, which must have
    at most one row per key, is left-joined in the same shuffle.
    """
    key = list(key)
    if key and is_small(df):
        window = Window.partitionBy(*key)
        window_columns = {
            name: expr(aggregate).over(window) for name, aggregate in aggregates.items()
        }
        result_df = df.withColumns(window_columns)
        return result_df if lookup_df is None else lookup(result_df, lookup_df, key)

    totals_df = df.groupBy(*key).agg(*named_columns(**aggregates))
    if not key:
        return df.withColumns(
            {name: totals_df.select(name).scalar() for name in aggregates}
        )
    if lookup_df is not None:
        totals_df = totals_df.join(lookup_df, key, "left")
    return lookup(df, totals_df, key, match_nulls=True)
