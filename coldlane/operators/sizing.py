"""Size and skew checks that decide when a broadcast or a plain window function is safe."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from coldlane.session import overridden
from coldlane.sources.filesystem import parquet_row_count

# Cap on the compressed size of a small table, even if the session's broadcast threshold is higher.
_MAX_SMALL_BYTES = 16 * 2**20
# Parquet can encode regular values in under a byte each, so the row count needs its own limit.
_MAX_SMALL_ROWS = 1_000_000
# Minimum number of hash buckets used to detect skewed keys.
_MIN_BUCKETS = 256
# Buckets with fewer rows than this never cause straggler tasks, however skewed they are.
_MIN_SKEWED_ROWS = 10_000
# Approximate ratio of a row's size in a shuffle to its size in Parquet.
_SHUFFLE_TO_PARQUET_RATIO = 4
_MIN_SPLIT_BYTES = 2**20
_row_count_cache: dict[tuple[str, int], int] = {}


def is_small(rows: DataFrame) -> bool:
    """Check that every source table of ``rows`` is within the broadcast threshold and row limit.

    Spark's estimate multiplies sizes at each join, so it greatly overestimates a dimension built
    from three tiny tables. File sizes and Parquet footers bound any DataFrame that does not fan out
    its input rows, and reading them triggers no Spark job. An input of unknown size is never small,
    and nothing is small when ``spark.sql.autoBroadcastJoinThreshold`` is -1.
    """
    spark = rows.sparkSession
    threshold = min(spark._jconf.autoBroadcastJoinThreshold(), _MAX_SMALL_BYTES)
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = (leaves.apply(i) for i in range(leaves.size()))
    return all(_is_small_table(spark, table, threshold) for table in tables)


def _is_small_table(spark: SparkSession, table, max_bytes: int) -> bool:
    size_bytes = int(str(table.stats().sizeInBytes()))
    if size_bytes > max_bytes:
        return False
    if (
        table.nodeName() != "LogicalRelation"
        or str(relation := table.relation()) != "parquet"
    ):
        return True
    cache_key = (str(relation.location().rootPaths()), size_bytes)
    if cache_key not in _row_count_cache:
        _row_count_cache[cache_key] = parquet_row_count(spark, relation.inputFiles())
    return _row_count_cache[cache_key] <= _MAX_SMALL_ROWS


def detect_skewed_keys(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching all skewed keys, with few false positives, or None if no skew."""
    num_buckets = max(get_shuffle_partitions(rows), _MIN_BUCKETS)
    bucket = expr(f"pmod(xxhash64({', '.join(key)}), {num_buckets})")
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    threshold = max(2 * sum(bucket_counts.values()) / num_buckets, _MIN_SKEWED_ROWS)
    skewed_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def repartition_if_small(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a small input by ``key``, moving a downstream shuffle earlier in the plan.

    A small table is scanned by one or two tasks, so costly per-row work is better done after the
    shuffle. For a large one it is better done before, where it makes the shuffled rows narrower.
    """
    return rows.repartition(*key) if is_small(rows) else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def use_smaller_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily shrink input splits to hold about as many rows as a shuffle partition.

    Business tables compress so well in Parquet that a default-sized split holds millions of rows,
    which would make a sort or aggregate spill. The row group size is set to allow these splits.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    target_bytes = max(advisory_bytes // _SHUFFLE_TO_PARQUET_RATIO, _MIN_SPLIT_BYTES)
    split_size = str(min(target_bytes, spark._jconf.filesMaxPartitionBytes()))
    conf_keys = ("spark.sql.files.maxPartitionBytes", "parquet.block.size")
    return overridden(spark, dict.fromkeys(conf_keys, split_size))
