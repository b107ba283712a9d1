"""Parquet checkpoints that compute a DataFrame once and survive executor loss."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from coldlane.operators.sizing import is_small
from coldlane.session import overridden
from coldlane.sources.filesystem import create_scratch_folder, scratch_scope

# Once a result is written, its shuffle files only waste local disk space on the executors.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to the cluster's shared scratch folder and read them back.

    Unlike a cache, Parquet survives executor loss, truncates the lineage, has a known size and
    allows column pruning for each downstream reader.
    """
    return _checkpoint_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "rows")
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the input is small and so cheaper to recompute."""
    return rows if is_small(rows) else materialize(rows)


def materialized(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its result and clean up its scratch tables."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "rows")
        with scratch_scope():
            return _checkpoint_to_parquet(job(rows, *args, **kwargs), folder)

    return wrapper


def _checkpoint_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(f"{folder}/data")
    return spark.read.schema(rows.schema).parquet(f"{folder}/data")
