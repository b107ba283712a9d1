"""Incremental customer dimension that preserves the surrogate keys referenced by fact tables."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.functions.columns import named_columns
from coldlane.operators.joins import lookup, semi_join
from coldlane.operators.lineage import materialize_if_large
from coldlane.operators.ranking import with_sequence_number
from coldlane.sources.keyed_table import KeyedTable
from coldlane.sources.schemas import INPUT_SCHEMAS
from coldlane.warehouse import dimensions, staging
from coldlane.warehouse.policy import Policy

# A customer counts as updated when one of these changes.
TRACKED_ATTRIBUTES = ("customer_hq_id", "customer_name", "status_code", "is_active")

_MASTER_COLUMNS = INPUT_SCHEMAS["customer_reference"].names
# These flags depend on all of an account's records, but only the top-ranked one is stored here.
_CROSS_RECORD_FLAGS = ("duplicate_key", "is_clean")


class CustomerDimensionTable:
    """A persisted customer dimension with stable surrogate keys.

    Each row stores its source ``master_record``. A later record replaces it only if it would also
    rank higher in a full rebuild, which makes upserts idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, policy: Policy | None = None):
        self.table = KeyedTable(spark, root, ["customer_key"])
        self.policy = policy or Policy()

    def upsert(self, customer_reference: DataFrame) -> None:
        """Upsert master records. The first call is the initial load and marks rows as unchanged."""
        records = customer_reference.filter("customer_id IS NOT NULL").select(
            *_MASTER_COLUMNS
        )
        revision = self.table.last_revision() + 1
        if revision == 1:
            keyed = dimensions.assign_customer_keys(self._best_records(records))
            initial_rows = keyed.select("*", *named_columns(change_type="'unchanged'"))
            self.table.commit(revision, inserts=initial_rows)
        else:
            inserts, updates = self._changes(records, self.table.read())
            self.table.commit(revision, inserts=inserts, upserts=updates)

    def read(self) -> DataFrame:
        """Read the dimension. ``change_type`` reflects the last upsert that modified each row."""
        return self.table.read().drop("master_record")

    def _best_records(self, records: DataFrame) -> DataFrame:
        staged = staging.stage_customers(records, self.policy.accept_spaced_open_market)
        master_record = named_columns(
            master_record=f"struct({', '.join(_MASTER_COLUMNS)})"
        )
        return dimensions.select_customer_attributes(staged, *master_record).drop(
            *_CROSS_RECORD_FLAGS
        )

    def _changes(
        self, records: DataFrame, existing: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return inserts for new customers and updates where the top-ranked record changed."""
        tracked_struct = f"struct({', '.join(TRACKED_ATTRIBUTES)})"
        members = existing.filter(f"customer_key <> {dimensions.DEFAULT_KEY}")
        matched = semi_join(
            members, records.select("customer_id").distinct(), "customer_id"
        )
        old_columns = named_columns(
            old_record="master_record", old_values=tracked_struct
        )
        affected = materialize_if_large(
            matched.select("customer_id", "customer_key", *old_columns)
        )
        deduplicated = self._best_records(
            records.unionByName(affected.select("old_record.*"))
        )
        changed = materialize_if_large(
            lookup(deduplicated, affected, "customer_id").filter(
                "NOT master_record <=> old_record"
            )
        )

        updates = changed.filter("customer_key IS NOT NULL").select(
            "customer_key",
            *deduplicated.columns,
            *named_columns(
                change_type=f"IF({tracked_struct} <=> old_values, 'unchanged', 'updated')"
            ),
        )
        max_key = (
            members.agg(*named_columns(key="coalesce(max(customer_key), 0)"))
            .first()
            .key
        )
        new_customers = changed.filter("customer_key IS NULL").select(
            *deduplicated.columns
        )
        inserts = with_sequence_number(new_customers, "place", ["customer_id"]).select(
            *named_columns(customer_key=f"{max_key} + place", change_type="'inserted'"),
            *deduplicated.columns,
        )
        return inserts, updates
