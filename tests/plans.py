"""Helpers for inspecting Spark physical plans and partition skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan: the initial plan before collection, or the final plan after it."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
