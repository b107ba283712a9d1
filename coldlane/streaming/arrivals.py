"""Read input tables as Structured Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.sources.csv_exports import stream_export
from coldlane.sources.schemas import INPUT_SCHEMAS

# By default, Spark skips files more than a week older than the newest file it has seen.
NEVER_SKIP_FILES = {"maxFileAge": "36500d"}


def stream_input(
    spark: SparkSession,
    folder: str,
    name: str,
    file_format: str = "parquet",
    max_batch_bytes: int = 2**38,
) -> DataFrame:
    """Stream the input table ``name`` from Parquet or CSV export files arriving in ``folder``.

    ``max_batch_bytes`` limits the micro-batch size; remaining files are deferred to later batches.
    """
    options = {"maxBytesPerTrigger": max_batch_bytes, **NEVER_SKIP_FILES}
    if file_format == "csv":
        return stream_export(spark, folder, name, **options)
    reader = spark.readStream.format(file_format).schema(INPUT_SCHEMAS[name])
    return reader.options(**options).load(folder)
