"""Skew-tolerant joins between a large DataFrame and a lookup table."""

import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from coldlane.functions.columns import all_not_null, named_columns
from coldlane.operators.sizing import is_small

# The bitmap filter has 2**26 bits, stored as at most 2**20 rows of one 64-bit word each.
_FILTER_WORDS = 2**20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    where: str | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows`` on shared key columns and an optional extra condition.

    A small table is broadcast. Otherwise a shuffle join is used, so that adaptive query execution
    (AQE) can split skewed partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    if is_small(table):
        equality_op = "<=>" if match_nulls else "="
        conditions = [f"{key} {equality_op} {alias}" for key, alias in aliases.items()]
        table = broadcast(table)
    else:
        conditions = _skew_join_conditions(aliases, table)
        table = table if match_nulls else table.filter(all_not_null(*keys))
    if where:
        conditions.append(f"({where})")
    joined = rows.join(
        table.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def _skew_join_conditions(aliases: dict[str, str], table: DataFrame) -> list[str]:
    """Build null-safe join conditions that force a dedicated shuffle on each side.

    AQE only splits skewed joins that read directly from two shuffles and whose output partitioning
    is not reused. That rules out a plain join next to an aggregate or another join on the same key.
    Null-safe equality prevents sharing a partitioning with aggregates. The last condition is
    logically redundant, but its table-specific tag prevents sharing with lookups into other tables.
    """
    table_tag = zlib.crc32(" ".join(table.columns).encode())
    key, alias = next(iter(aliases.items()))
    tag_condition = (
        f"IF({key} IS NULL, {table_tag}, 0) = IF({alias} IS NULL, {table_tag}, 0)"
    )
    return [*(f"{key} <=> {alias}" for key, alias in aliases.items()), tag_condition]


def anti_join(rows: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``table``, including all rows with a null key."""
    return lookup(rows, table, on, "left_anti")


def semi_join(rows: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``table``."""
    return lookup(rows, table, on, "left_semi")


def selective_semi_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a :func:`semi_join` optimized for few matches, such as history against a new batch.

    If ``table`` is too large to broadcast, a bitmap of its key hashes is broadcast instead to
    filter out most rows before the shuffle. This scans ``table`` twice.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not is_small(table):
        word, mask = _bitmap_word_and_mask(_key_hash_expr(keys))
        is_set = expr(f"{word} = _word AND (_bits & {mask}) <> 0")
        rows = rows.join(broadcast(build_key_bitmap(table, keys)), is_set, "left_semi")
    return semi_join(rows, table, keys)


def build_key_bitmap(
    rows: DataFrame, key: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Build a bounded-size bitmap with a bit set for each key with at least ``min_rows`` rows."""
    hashes = rows.select(*named_columns(_hash=_key_hash_expr(key)))
    if min_rows > 1:
        hashes = hashes.groupBy("_hash").count().filter(f"count >= {min_rows}")
    word, mask = _bitmap_word_and_mask("_hash")
    return hashes.groupBy(*named_columns(_word=word)).agg(
        *named_columns(_bits=f"bit_or({mask})")
    )


def with_bitmap_hit(
    rows: DataFrame, name: str, bitmap: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Flag rows whose key may be in a bitmap from :func:`build_key_bitmap`.

    False positives are possible; false negatives are not.
    """
    word, mask = _bitmap_word_and_mask(_key_hash_expr(key))
    joined = rows.join(broadcast(bitmap), expr(f"{word} = _word"), "left")
    is_set = expr(f"(coalesce(_bits, 0) & {mask}) <> 0")
    return joined.withColumn(name, is_set).drop("_word", "_bits")


def _key_hash_expr(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _bitmap_word_and_mask(hash_expr: str) -> tuple[str, str]:
    return (
        f"pmod({hash_expr} >> 6, {_FILTER_WORDS})",
        f"shiftleft(1L, int({hash_expr} & 63))",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
