"""Create a Spark session with the recommended configuration for this library.

Any other classic session also works. Spark Connect is not supported, because scratch directories
and table versions are managed through the Hadoop FileSystem API in the session's JVM.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Fact tables are a third smaller than with the default codec, for a few percent more CPU.
    "spark.sql.parquet.compression.codec": "zstd",
    # Rely on adaptive query execution (AQE) to handle skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when every build-side partition fits, to avoid sorting fact tables.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Allow a table of a few megabytes to be scanned by more than one or two tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Many queries share stages. These let Spark reuse their compiled code instead of evicting it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column costs more than building the query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("coldlane")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in original.items() if value != settings[key]
    }
    for key in to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
