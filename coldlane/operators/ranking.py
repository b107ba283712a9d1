"""Row numbering and ranking without sorting a whole table or group in one task.

Spark processes each window partition in a single task. These operators range-partition the rows
instead, number each partition locally and add the size of the preceding partitions as an offset.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    expr,
    rank,
    spark_partition_id,
    when,
)

from coldlane.functions.columns import columns_except, named_columns
from coldlane.operators.concurrency import run_concurrently
from coldlane.operators.joins import lookup
from coldlane.operators.lineage import materialize
from coldlane.operators.sizing import detect_skewed_keys, is_small


class RankSpec(NamedTuple):
    """A ranking ordered by the ``by`` columns, nulls last, and partitioned by ``within``."""

    by: Sequence[str]
    within: Sequence[str] = ()
    descending: bool = False

    def order(self) -> list[Column]:
        """Return the sort expressions."""
        direction = desc_nulls_last if self.descending else asc_nulls_last
        return [direction(column) for column in self.by]

    def window(self) -> WindowSpec:
        """Return the equivalent window spec, which processes each group in a single task."""
        return Window.partitionBy(*self.within).orderBy(*self.order())


def with_sequence_number(rows: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    """Add consecutive row numbers from 1 in ascending order of ``by``, which must be unique."""
    return _number_across_partitions(_range_partition_and_sort(rows, by), name)


def with_global_rank(rows: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    """Add a global ascending rank over mostly distinct ``by`` values, using a single shuffle.

    Rows with a skewed value are salted by input partition ID, then all given that value's minimum
    rank. ``rows`` must therefore be materialized, so that a retried task reads the same rows.
    """
    is_skewed = None if is_small(rows) else detect_skewed_keys(rows, by)
    if is_skewed is None:
        return _rank_by_range_partition(rows, name, by)
    salted = rows.withColumn("_piece", when(is_skewed, spark_partition_id()))
    ranked = _rank_by_range_partition(salted, name, [*by, "_piece"]).drop("_piece")
    skewed_rows = ranked.filter(is_skewed)
    min_ranks = skewed_rows.groupBy(*by).agg(F.min(name).alias(name))
    reranked = lookup(skewed_rows.drop(name), min_ranks, by, match_nulls=True)
    return ranked.filter(~is_skewed).unionByName(reranked)


def with_ranks(rows: DataFrame, **rank_specs: RankSpec) -> DataFrame:
    """Add one rank column per keyword: 1 plus the number of rows that sort strictly earlier.

    Distinct values are ranked, weighted by their row counts, and joined back. This keeps a large
    group or a large tie, such as all zero amounts, from landing in one task. ``rows`` is rescanned
    for each rank, so it should be materialized. Plain window functions are used only when the input
    is small and every rank is grouped.
    """
    if is_small(rows) and all(spec.within for spec in rank_specs.values()):
        return rows.withColumns(
            {
                name: rank().over(spec.window()).cast("long")
                for name, spec in rank_specs.items()
            }
        )

    def rank_distinct_values(name: str) -> DataFrame:
        spec = rank_specs[name]
        value_counts = rows.groupBy(*spec.within, *spec.by).agg(
            *named_columns(_ties="count(*)")
        )
        cumulative = with_preceding_weight(
            value_counts, "_earlier", "_ties", spec.order(), spec.within
        )
        return cumulative.selectExpr(*spec.within, *spec.by, f"_earlier + 1 AS {name}")

    ranked = rows
    for ranks in run_concurrently(rows.sparkSession, rank_distinct_values, rank_specs):
        ranked = lookup(
            ranked, ranks, columns_except(ranks, *rank_specs), match_nulls=True
        )
    return ranked


def with_preceding_weight(
    rows: DataFrame,
    name: str,
    weight: str,
    order: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running sum of ``weight`` per group. ``order`` must not have ties."""
    partitioned = _materialize_partitions(rows.repartitionByRange(*within, *order))
    partition_keys = [*within, "_slice"]
    local_sums = partitioned.withColumn(
        "_local", _exclusive_running_sum(weight, partition_keys, order)
    )
    if within:
        totals = partitioned.groupBy(*partition_keys).agg(
            *named_columns(_size=f"sum({weight})")
        )
        offsets = totals.select(
            *partition_keys,
            *named_columns(_offset=_exclusive_running_sum("_size", within, ["_slice"])),
        )
        # Only a partition's first group can start in an earlier one, so each has at most one offset.
        local_sums = lookup(
            local_sums,
            broadcast(offsets.filter("_offset <> 0")),
            partition_keys,
            match_nulls=True,
        )
    else:
        local_sums = local_sums.withColumn(
            "_offset", _cumulative_slice_offset(partitioned, weight)
        )
    return local_sums.selectExpr(
        *rows.columns, f"_local + coalesce(_offset, 0) AS {name}"
    )


def _rank_by_range_partition(
    rows: DataFrame, name: str, by: Sequence[str]
) -> DataFrame:
    """Add a global rank. Range partitioning co-locates ties, so the window adds no shuffle."""
    min_position = F.min("_position").over(Window.partitionBy(*by))
    return _number_across_partitions(
        _range_partition_and_sort(rows, by).withColumn("_position", min_position), name
    )


def _range_partition_and_sort(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding each row's ``_position`` within its partition."""
    order = RankSpec(by).order()
    # The lower 33 bits of this ID are the zero-based row index within the partition.
    position_expr = f"monotonically_increasing_id() & {2**33 - 1}"
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.select("*", *named_columns(_position=position_expr))


def _number_across_partitions(indexed_rows: DataFrame, name: str) -> DataFrame:
    partitioned = _materialize_partitions(indexed_rows)
    global_position = _cumulative_slice_offset(partitioned, "1") + expr("_position + 1")
    return partitioned.select(
        *columns_except(indexed_rows, "_position"), global_position.alias(name)
    )


def _materialize_partitions(partitioned: DataFrame) -> DataFrame:
    """Materialize rows with their partition ID, as sampled range bounds can change on recompute."""
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _cumulative_slice_offset(partitioned: DataFrame, weight: str) -> Column:
    """Return the total weight of the partitions preceding each row's partition.

    Collects one value per partition to the driver.
    """
    totals = dict(partitioned.groupBy("_slice").agg(expr(f"sum({weight})")).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    suffix = "D" if any(isinstance(total, float) for total in totals.values()) else "L"
    offsets = ", ".join(
        f"{offset}{suffix}" for offset in accumulate(ordered_totals, initial=0)
    )
    return expr(f"array({offsets})[_slice]")


def _exclusive_running_sum(
    weight: str, within: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - col(weight)
