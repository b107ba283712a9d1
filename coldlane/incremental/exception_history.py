"""Exception history tracked across runs to show which exceptions were corrected at the source."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.functions.columns import columns_except, named_columns
from coldlane.sources.keyed_table import KeyedTable

_EXCEPTION_KEY = ["exception_id", "exception_type"]


class ExceptionHistory:
    """One row per exception ever detected: open if in the latest run, otherwise resolved."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, _EXCEPTION_KEY)

    def merge(self, run: int, exception_log: DataFrame) -> None:
        """Merge a run's full exception log into the history, writing only the changed rows."""
        detected = exception_log.groupBy(*_EXCEPTION_KEY, "owner_domain").agg(
            *named_columns(
                first_run=str(run),
                resolution_status="'OPEN'",
                occurrences="count(*)",
                financial_impact="sum(financial_impact)",
            )
        )
        revision = self.table.last_revision() + 1
        if revision == 1:
            self.table.commit(revision, inserts=detected)
        else:
            self.table.commit(revision, upserts=_changes(self.read(), detected))

    def read(self) -> DataFrame:
        """Read the exception history."""
        return self.table.read()


def _changes(existing: DataFrame, detected: DataFrame) -> DataFrame:
    """Return new and changed exceptions, plus those no longer detected, marked as resolved."""
    state_struct = f"struct({', '.join(columns_except(detected, *_EXCEPTION_KEY))})"
    joined = existing.select(*_EXCEPTION_KEY, *named_columns(old=state_struct)).join(
        detected.select(*_EXCEPTION_KEY, *named_columns(new=state_struct)),
        _EXCEPTION_KEY,
        "full",
    )
    merged_columns = named_columns(
        owner_domain="coalesce(new, old).owner_domain",
        first_run="coalesce(old, new).first_run",
        resolution_status="IF(new IS NULL, 'RESOLVED', 'OPEN')",
        occurrences="coalesce(new, old).occurrences",
        financial_impact="coalesce(new, old).financial_impact",
    )
    return (
        joined.select(*_EXCEPTION_KEY, *merged_columns, "old")
        .filter(f"NOT old <=> {state_struct}")
        .drop("old")
    )
