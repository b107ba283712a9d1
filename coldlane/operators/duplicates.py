"""Skew-tolerant counting and ranking of rows with duplicate keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, count, row_number

from coldlane.functions.columns import columns_except, named_columns
from coldlane.operators.joins import build_key_bitmap, lookup, with_bitmap_hit
from coldlane.operators.lineage import materialize
from coldlane.operators.ranking import with_preceding_weight
from coldlane.operators.sizing import (
    detect_skewed_keys,
    is_small,
    use_smaller_splits,
    get_shuffle_partitions,
)


def with_duplicate_rank(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    has_fanout: bool = False,
) -> DataFrame:
    """Add ``duplicate_count`` and ``dedup_rank`` (1, 2, 3) per key, treating null keys as equal.

    Duplicates are ranked by ``order_by`` and then by all non-key columns in order, nulls last,
    so the result does not depend on the input order.

    Non-skewed keys are ranked in a window with a single shuffle. A first pass over the key columns
    detects skewed keys that would cause straggler tasks, and these are ranked in slices. That pass
    is skipped for small inputs, unless ``has_fanout`` indicates that a join multiplied their rows.
    """
    tie_breakers = [asc_nulls_last(column) for column in columns_except(df, *key)]
    sort_order = [*order_by, *tie_breakers]
    is_skewed = detect_skewed_keys(df, key) if has_fanout or not is_small(df) else None
    if is_skewed is None:
        return _rank_in_window(df, key, sort_order)
    non_skewed_df = _rank_in_window(df.filter(~is_skewed), key, sort_order)
    return non_skewed_df.unionByName(
        _rank_in_slices(df.filter(is_skewed), key, sort_order)
    )


def with_sparse_duplicate_rank(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply :func:`with_duplicate_rank` to the parsed rows of a large input with few duplicates.

    Only key hashes are shuffled to find candidate duplicates. Rows known to be unique are not
    shuffled, and the candidates are ranked by their full keys. Detection runs on the unparsed
    input, so ``parse`` must work row by row and leave the key unchanged.
    """
    parsed_df = parse(df)
    if is_small(df):
        return with_duplicate_rank(parsed_df, key, order_by)

    with use_smaller_splits(df.sparkSession):
        duplicate_bitmap = materialize(build_key_bitmap(df, key, min_rows=2))
    flagged_df = with_bitmap_hit(df, "_may_repeat", duplicate_bitmap, key)
    candidates_df = materialize(
        parse(flagged_df.filter("_may_repeat").drop("_may_repeat"))
    )
    # With a literal 1, later filters would be pushed below the join and parse their columns twice.
    non_foldable_one = "IF(_may_repeat, NULL, 1L)"
    unique_df = (
        with_bitmap_hit(parsed_df, "_may_repeat", duplicate_bitmap, key)
        .filter("NOT _may_repeat")
        .select(
            *parsed_df.columns,
            *named_columns(
                dedup_rank=non_foldable_one, duplicate_count=non_foldable_one
            ),
        )
    )
    return unique_df.unionByName(with_duplicate_rank(candidates_df, key, order_by))


def filter_unique_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs exactly once. Skewed keys are aggregated before the shuffle."""
    is_skewed = None if is_small(df) else detect_skewed_keys(df, key)
    non_skewed_df = df if is_skewed is None else df.filter(~is_skewed)
    counted_df = non_skewed_df.withColumn(
        "_copies", count("*").over(Window.partitionBy(*key))
    )
    if is_skewed is not None:
        aggregates = {
            column: f"any_value({column})" for column in columns_except(df, *key)
        }
        aggregated_df = (
            df.filter(is_skewed)
            .groupBy(*key)
            .agg(*named_columns(_copies="count(*)", **aggregates))
        )
        counted_df = counted_df.unionByName(aggregated_df)
    return counted_df.filter("_copies = 1").drop("_copies")


def _rank_in_window(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Rank and count duplicates in a window. They share one sort; either is pruned if unused."""
    window = Window.partitionBy(*key)
    ranked_df = df.withColumn(
        "dedup_rank", row_number().over(window.orderBy(*order_by)).cast("long")
    )
    return ranked_df.withColumn("duplicate_count", count("*").over(window))


def _rank_in_slices(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Collapse exact duplicates into weighted rows, rank those, and explode them across tasks."""
    distinct_df = df.groupBy(*df.columns).agg(*named_columns(_copies="count(*)"))
    offsets_df = with_preceding_weight(
        distinct_df, "_earlier", "_copies", order_by, within=key
    )
    counts_df = df.groupBy(*key).agg(*named_columns(duplicate_count="count(*)"))
    slices_df = (
        lookup(offsets_df, counts_df, key, match_nulls=True)
        .select(
            "*",
            *named_columns(_last="_earlier + _copies", _length="ceil(sqrt(_copies))"),
        )
        .select(
            "*",
            *named_columns(_first="explode(sequence(_earlier + 1, _last, _length))"),
        )
        .repartition(get_shuffle_partitions(df), *key, "_first")
    )
    ranks = named_columns(
        dedup_rank="explode(sequence(_first, least(_first + _length - 1, _last)))"
    )
    return slices_df.select(*df.columns, *ranks, "duplicate_count")
