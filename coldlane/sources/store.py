"""A directory of named Parquet tables, each fully overwritten on write."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from coldlane.functions.dates import CALENDAR_END, CALENDAR_START
from coldlane.operators.sizing import is_small
from coldlane.sources import filesystem

LOADED_AT = "loaded_at"
PARTITION_COLUMN = "part"
# Used when the session sets no codec. Tables have long retention, so high compression pays off.
_DEFAULT_CODEC = "zstd"


def _month_partition_expr(month_expr: str) -> str:
    """Return SQL for a yyyymm partition. Months outside the calendar are typos and map to -1."""
    in_calendar = f"{month_expr} BETWEEN {CALENDAR_START:%Y%m} AND {CALENDAR_END:%Y%m}"
    return f"IF({in_calendar}, {month_expr}, -1)"


# Partition expression for each table that is partitioned by month or recipient.
PARTITIONED_BY = {
    "fact_sales_order_line": _month_partition_expr("ship_date_key DIV 100"),
    "fact_load_freight": _month_partition_expr("load_date_key DIV 100"),
    "rpt_fob_variance_detail": _month_partition_expr(
        "calendar_year * 100 + calendar_month"
    ),
    "rpt_load_efficiency_by_shipto": _month_partition_expr("ship_date_key DIV 100"),
    "exception_worklists": "recipient",
}


class MissingTableError(LookupError):
    """Raised when a table was never written or its last write did not complete."""


class TableStore:
    """Stores each table as plain Parquet in ``<root>/<name>``, readable by external tools.

    The files include a ``loaded_at`` audit column that identifies the run. Its value is the same
    in all tables written by one store instance. A store only writes to a directory that was empty
    when a store first used it, so a mistyped path cannot overwrite unrelated data.

    A table is replaced only once its new version is fully written. The previous version is archived
    in ``<root>/_replaced`` for rollback and is never deleted by the store.
    """

    def __init__(
        self, spark: SparkSession, root: str, run_time: datetime | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_time = run_time or datetime.now(UTC)
        self._written_schemas: dict[str, StructType] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "TableStore":
        """Open the store at ``root`` or, if unset, a scratch store deleted by Spark's exit."""
        return cls(spark, root or filesystem.create_scratch_folder(spark, "tables"))

    def path(self, name: str) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a fully written version of the table exists."""
        return filesystem.is_write_complete(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. A failed write leaves it unchanged."""
        with filesystem.replacing(self.spark, self.root, name) as staging_dir:
            timestamped_df = df.withColumn(LOADED_AT, lit(self.run_time))
            _write_files(
                timestamped_df, staging_dir, PARTITIONED_BY.get(name.rpartition("/")[2])
            )
        self._written_schemas[name] = df.schema
        return self.read(name)

    def read(self, name: str, part: int | str | None = None) -> DataFrame:
        """Read the table without its audit and partition columns, pruned to ``part`` if given."""
        if not self.has(name):
            raise MissingTableError(f"no complete table at {self.path(name)}")
        reader = self.spark.read
        if name in self._written_schemas:
            reader = reader.schema(self._written_schemas[name])
        df = reader.parquet(self.path(name))
        return (df if part is None else df.filter(col(PARTITION_COLUMN) == part)).drop(
            LOADED_AT, PARTITION_COLUMN
        )

    def register_views(self) -> list[str]:
        """Register each complete table as a temp view for ad hoc SQL and return the view names."""
        entries = filesystem.list_names(self.spark, self.root)
        table_names = [
            name for name in entries if not name.startswith("_") and self.has(name)
        ]
        for name in table_names:
            self.spark.read.parquet(self.path(name)).createOrReplaceTempView(name)
        return table_names


def _write_files(df: DataFrame, path: str, partition_expr: str | None) -> None:
    spark = df.sparkSession
    codec = spark.conf.get("spark.sql.parquet.compression.codec", _DEFAULT_CODEC)
    if partition_expr is None:
        df.write.parquet(path, compression=codec)
        return
    output_df = df.withColumn(PARTITION_COLUMN, expr(partition_expr))
    # Skip the shuffle for large tables, where each task has enough rows to avoid small files.
    if is_small(df):
        output_df = output_df.hint("rebalance", PARTITION_COLUMN)
    output_df.write.partitionBy(PARTITION_COLUMN).parquet(path, compression=codec)
    # An empty DataFrame produces no partitions, so write an empty file to preserve the schema.
    if not any(
        name.startswith(f"{PARTITION_COLUMN}=")
        for name in filesystem.list_names(spark, path)
    ):
        df.limit(0).write.parquet(
            f"{path}/{PARTITION_COLUMN}=__HIVE_DEFAULT_PARTITION__"
        )
