"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    explode,
    length,
    lit,
    nullif,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from coldlane.operators.joins import lookup

WHITESPACE = r"\x20\x09-\x0D"
_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITESPACE}]"), "")


def has_word(text: Column) -> Column:
    """Check whether ``text`` contains a non-whitespace character."""
    return text.rlike(f"[^{WHITESPACE}]")


def document_key() -> Column:
    """Build a sortable document key from ``doc_id`` (nulls last) and a hash of the text.

    Duplicate rows count as one document; rows with the same id but different text are distinct.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("version"))


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a document key."""
    return nullif(key["id"], lit(_MAX_DOC_ID))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once however often ``body`` uses it, even inside a loop over an array."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum the integer results of applying ``func`` to each array element."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def map_sliding_windows(
    values: Column, window_size: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``window_size`` array elements."""
    last_elements = F.slice(values, window_size, size(values))
    return transform(
        last_elements,
        lambda last, start: combine(
            *(values[start + i] for i in range(window_size - 1)), last
        ),
    )


def doubling_steps(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the size of the array."""
    return F.slice(lit([2**k for k in range(31)]), 1, length(F.bin(size(values))))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it cannot collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while any(column.endswith(name) for column in existing_names):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    The struct goes through ``explode`` so that a downstream filter on one field cannot recompute it.
    """
    temp_name = unique_column_name(df, "_findings")
    exploded = df.select("*", explode(array(struct_column)).alias(temp_name))
    fields = exploded.schema[temp_name].dataType.names
    return exploded.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_lookup_fields(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Null-safe join ``key`` to the first column of ``lookup_df`` and add ``build_fields``' output.

    ``build_fields`` receives the remaining lookup columns as a struct, null for unmatched rows.
    """
    key_name = unique_column_name(df, "_key")
    match_name = unique_column_name(df, "_match")
    lookup_key, *value_columns = lookup_df.columns
    packed = lookup_df.select(
        col(lookup_key).alias(key_name), struct(*value_columns).alias(match_name)
    )
    joined = lookup(df.withColumn(key_name, key), packed, key_name, match_nulls=True)
    return with_struct_fields(joined, build_fields(col(match_name))).drop(
        key_name, match_name
    )
