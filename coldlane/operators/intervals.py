"""Date range joins that scale near-linearly, however many ranges share a key.

Joining on the key and then filtering on the dates compares every day with every range of that key.
Instead, each range is split into aligned blocks of 1, 2, 4, ... days (dyadic intervals), at most
two of each size. A day falls in exactly one block of each size, so the range join becomes an
equi-join with no duplicate or false matches. All ranges are inclusive at both ends.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lag, lead

from coldlane.functions.columns import all_not_null, named_columns
from coldlane.functions.dates import CALENDAR_END, CALENDAR_START, date_literal
from coldlane.operators.joins import lookup, union_all, semi_join, anti_join
from coldlane.operators.lineage import materialize
from coldlane.operators.sizing import get_shuffle_partitions

# A block of 2**22 days is longer than the years 1 to 9999, so no range contains one.
_MAX_LEVEL = 21
_BLOCK_KEY = ("_level", "_block")
_DAYS_PER_SLICE = 64
# Up to this many ranges per key, pairwise comparison is cheaper than splitting into blocks.
_MAX_INLINE_RANGES = 32
# Timelines are joined on date bins of 2**7 days.
_DATE_BIN_LEVEL = 7


def join_covering_ranges(
    days: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    day: str,
    first: str,
    last: str,
) -> DataFrame:
    """Join each row of ``days`` to the ``ranges`` that have the same key and contain its date.

    Skewed blocks are salted: their days are spread across tasks and their ranges are replicated for
    each salt. Adaptive query execution (AQE) misses this skew because it only sees the small join
    inputs, not the number of output rows.
    """
    join_keys = [*on, *_BLOCK_KEY]
    blocks = _split_into_blocks(ranges, first, last)
    probes = _with_enclosing_blocks(days, day, str(_MAX_LEVEL))
    if days.groupBy(*on).count().filter(f"count > {_DAYS_PER_SLICE}").isEmpty():
        return probes.join(blocks, join_keys).drop(*_BLOCK_KEY)

    salt_counts = probes.groupBy(*join_keys).agg(
        *named_columns(_slices=f"ceil(count(*) / {_DAYS_PER_SLICE})")
    )
    skewed_blocks = materialize(salt_counts.filter("_slices > 1"))

    def salt_and_repartition(rows: DataFrame, salt_expr: str) -> DataFrame:
        salted = lookup(rows, skewed_blocks, join_keys).select(
            *rows.columns, *named_columns(_slice=salt_expr)
        )
        return salted.repartition(get_shuffle_partitions(rows), *join_keys, "_slice")

    probes = salt_and_repartition(
        probes, f"pmod(xxhash64({', '.join(days.columns)}), coalesce(_slices, 1))"
    )
    blocks = salt_and_repartition(
        blocks, "explode(sequence(0, coalesce(_slices, 1) - 1))"
    )
    return (
        probes.hint("merge")
        .join(blocks, [*join_keys, "_slice"])
        .drop(*_BLOCK_KEY, "_slice")
    )


def build_min_value_timeline(
    ranges: DataFrame, on: Sequence[str], value_col: str, first: str, last: str
) -> DataFrame:
    """Flatten overlapping ranges into disjoint ones, each with the minimum ``value_col`` in effect.

    The result has the columns ``on``, ``value_col``, ``valid_from`` and ``valid_to``. Days that no
    range covers are omitted. ``ranges`` is scanned several times, so it should be materialized.
    """
    ranges = ranges.filter(all_not_null(*on, first, last))
    range_counts = ranges.groupBy(*on).count()
    skewed_keys = materialize(
        range_counts.filter(f"count > {_MAX_INLINE_RANGES}").select(*on)
    )
    min_values = _min_value_inline(
        anti_join(ranges, skewed_keys, on), on, value_col, first, last
    )
    if not skewed_keys.isEmpty():
        skewed_ranges = semi_join(ranges, skewed_keys, on)
        min_values = min_values.unionByName(
            _min_value_by_blocks(skewed_ranges, on, value_col, first, last)
        )

    # A key has at most one row per day, so the calendar length bounds each window partition.
    date_window = Window.partitionBy(*on).orderBy("valid_from")
    return (
        min_values.withColumn("_previous", lag(value_col).over(date_window))
        .filter(f"NOT ({value_col} <=> _previous)")
        .withColumn("valid_to", date_sub(lead("valid_from").over(date_window), 1))
        .filter(f"{value_col} IS NOT NULL")
        .select(*on, value_col, "valid_from", "valid_to")
    )


def _min_value_inline(
    ranges: DataFrame, on: Sequence[str], value_col: str, first: str, last: str
) -> DataFrame:
    """Compute the minimum value per change date by collecting each key's ranges into an array."""
    change_dates = f"flatten(transform(_ranges, each -> {_change_dates_expr(f'each.{first}', f'each.{last}')}))"
    in_range = f"valid_from >= each.{first} AND valid_from <= each.{last}"
    min_expr = (
        f"array_min(transform(_ranges, each -> IF({in_range}, each.{value_col}, NULL)))"
    )
    return (
        ranges.repartition(*on)
        .groupBy(*on)
        .agg(
            *named_columns(
                _ranges=f"collect_list(struct({value_col}, {first}, {last}))"
            )
        )
        .select(
            "*", *named_columns(valid_from=f"explode(array_distinct({change_dates}))")
        )
        .select(*on, "valid_from", *named_columns(**{value_col: min_expr}))
    )


def _min_value_by_blocks(
    ranges: DataFrame, on: Sequence[str], value_col: str, first: str, last: str
) -> DataFrame:
    """Compute the minimum value per change date with a block join, for any number of ranges."""
    min_agg = named_columns(**{value_col: f"min({value_col})"})
    blocks = (
        _split_into_blocks(ranges, first, last).groupBy(*on, *_BLOCK_KEY).agg(*min_agg)
    )
    change_date_cols = named_columns(
        valid_from=f"explode({_change_dates_expr(first, last)})"
    )
    change_dates = (
        ranges.select(*on, first, last, *change_date_cols)
        .groupBy(*on, "valid_from")
        .agg(*named_columns(_top=f"max({_max_level_expr(first, last)})"))
        .withColumn("_top", F.max("_top").over(Window.partitionBy(*on)))
    )
    matched = _with_enclosing_blocks(change_dates, "valid_from", "_top").join(
        blocks, [*on, *_BLOCK_KEY]
    )
    return union_all([matched, change_dates]).groupBy(*on, "valid_from").agg(*min_agg)


def _change_dates_expr(first: str, last: str) -> str:
    """Return SQL for the dates the minimum can change: a range's start and the day after it ends."""
    return f"array({first}, date_add({last}, 1))"


def index_timeline(timeline: DataFrame) -> DataFrame:
    """Materialize a timeline for :func:`lookup_in_force`, with one row per range and date bin."""
    date_bins = f"explode(sequence({_date_bin_expr('valid_from')}, {_date_bin_expr('valid_to')}))"
    return materialize(timeline.select("*", *named_columns(_stretch=date_bins)))


def lookup_in_force(
    rows: DataFrame, index: DataFrame, on: Sequence[str], day: str
) -> DataFrame:
    """Left join each row to the indexed timeline entry in effect on its ``day``.

    Ranges are disjoint, so a row is compared with at most one entry per day in its date bin.
    """
    in_range = f"{day} >= valid_from AND {day} <= valid_to"
    return lookup(
        with_date_bin(rows, day), index, [*on, "_stretch"], where=in_range
    ).drop("_stretch", "valid_from", "valid_to")


def with_date_bin(rows: DataFrame, day: str) -> DataFrame:
    """Add ``_stretch``, the date bin of ``day``, used as a join key into an indexed timeline."""
    return rows.select("*", *named_columns(_stretch=_date_bin_expr(day)))


def _date_bin_expr(day: str) -> str:
    """Return SQL for the date bin, clamped to the calendar so that open-ended ranges stay cheap."""
    start = date_literal(CALENDAR_START)
    end = date_literal(CALENDAR_END)
    return f"shiftright(unix_date(least(greatest({day}, {start}), {end})), {_DATE_BIN_LEVEL})"


def _max_level_expr(first: str, last: str) -> str:
    """Return SQL for the level (log2 of the size) of the largest block that could fit a range."""
    return f"length(bin(datediff({last}, {first}) + 1)) - 1"


def _with_levels(rows: DataFrame, max_level: str) -> DataFrame:
    return rows.select("*", *named_columns(_level=f"explode(sequence(0, {max_level}))"))


def _with_enclosing_blocks(days: DataFrame, day: str, max_level: str) -> DataFrame:
    block_cols = named_columns(_block=f"shiftright(unix_date({day}), _level)")
    return _with_levels(days, max_level).select("*", *block_cols)


def _split_into_blocks(ranges: DataFrame, first: str, last: str) -> DataFrame:
    """Split ranges into blocks, keeping each level's edge blocks that no larger block covers."""
    block_bounds = named_columns(
        _low=f"shiftright(unix_date({first}) - 1, _level) + 1",
        _high=f"shiftright(unix_date({last}) + 1, _level) - 1",
    )
    unpaired_blocks = (
        "array(IF((_low & 1) = 1, _low, NULL), IF((_high & 1) = 0, _high, NULL))"
    )
    return (
        _with_levels(ranges, _max_level_expr(first, last))
        .select("*", *block_bounds)
        .filter("_low <= _high")
        .select(
            *ranges.columns,
            "_level",
            *named_columns(_block=f"explode({unpaired_blocks})"),
        )
        .filter("_block IS NOT NULL")
    )
