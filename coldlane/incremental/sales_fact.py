"""Incremental sales fact table, updated from sales line batches and late-arriving master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from coldlane.functions.columns import named_columns
from coldlane.functions.decimals import subtract_amounts
from coldlane.functions.sales import LINE_KEY
from coldlane.incremental.deliveries import DeliveryLog
from coldlane.incremental.stable_keys import SurrogateKeyRegistry
from coldlane.operators.concurrency import run_concurrently
from coldlane.operators.joins import union_all, selective_semi_join
from coldlane.operators.lineage import materialize
from coldlane.sources.filesystem import scratch_scope
from coldlane.sources.keyed_table import KeyedTable
from coldlane.warehouse import facts, staging
from coldlane.warehouse.model import Warehouse

# A line counts as reassigned when one of these changes.
_DIMENSION_COLUMNS = (
    "customer_key",
    "product_key",
    "customer_hq_id",
    "status_code",
    "commodity_id",
)


class SalesFactTable:
    """A persisted sales fact table over all lines received so far, with its own surrogate keys.

    A duplicate key invalidates every line that shares it, even if the duplicate is in another batch
    or is itself invalid. Each batch's keys are therefore stored, and a new batch scans only those,
    without shuffling them. Customer and product surrogate keys stay stable as master data grows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = KeyedTable(spark, f"{root}/fact", LINE_KEY)
        self.instalments = DeliveryLog(spark, root)
        self.keys = {
            "customers": SurrogateKeyRegistry(
                spark, f"{root}/customers", "customer_id", "customer_key"
            ),
            "products": SurrogateKeyRegistry(
                spark, f"{root}/products", "item_id", "product_key"
            ),
        }

    @scratch_scope()
    def apply(self, name: str, order_lines: DataFrame, master_data: Warehouse) -> None:
        """Apply a batch of lines, priced using ``master_data``. Skip an already applied ``name``."""
        if name in self.instalments.applied():
            return
        line_keys = order_lines.select(*LINE_KEY).dropna().distinct()
        keys = self.instalments.add_extract("keys", line_keys)
        duplicate_keys = materialize(
            selective_semi_join(keys.earlier, keys.new, LINE_KEY).distinct()
        )

        # Clean lines have unique keys and are already partitioned by them, which this join reuses.
        clean_lines = staging.clean_sales_lines(order_lines).join(
            duplicate_keys, list(LINE_KEY), "left_anti"
        )
        lines = facts.produce_lines(clean_lines, master_data.stg_product_master)
        inserts = facts.build_sales_fact(self._keyed_and_priced(lines, master_data))
        self.table.commit(
            self.instalments.next_number(), inserts=inserts, deletes=duplicate_keys
        )
        self.instalments.record(name)

    @scratch_scope()
    def restate(self, name: str, master_data: Warehouse) -> None:
        """Recompute the existing lines against ``master_data`` and log each change.

        Only changed lines are written. Lines whose item is reclassified as non-produce are deleted
        permanently. An already applied ``name`` or unchanged master data leaves the rows unchanged.
        """
        if name in self.instalments.applied():
            return
        revision = self.instalments.next_number()
        existing = self.table.read(before=revision)
        lines = existing.select(*facts.LINE_COLUMNS, *named_columns(old="struct(*)"))
        produce, non_produce = facts.split_produce(
            lines, master_data.stg_product_master
        )
        restated = facts.with_measures(self._keyed_and_priced(produce, master_data))
        comparison = restated.select("old", struct(*existing.columns).alias("new"))
        changed = materialize(
            union_all([comparison.filter("NOT new <=> old"), non_produce.select("old")])
        )

        self.table.commit(
            revision,
            upserts=changed.filter("new IS NOT NULL").select("new.*"),
            deletes=changed.filter("new IS NULL").select("old.*").select(*LINE_KEY),
        )
        change_log = _build_change_log(changed).withColumn("restatement", lit(name))
        self.instalments.add_extract("changes", change_log)
        self.instalments.record(name)

    def read(self) -> DataFrame:
        """Read the sales fact table."""
        return self.table.read()

    def changes(self) -> DataFrame:
        """Return a row for each line that a ``restatement`` removed, repriced or reassigned."""
        return self.spark.read.parquet(f"{self.instalments.root}/changes").drop(
            "delivery"
        )

    def _keyed_and_priced(self, lines: DataFrame, master_data: Warehouse) -> DataFrame:
        customers = master_data.stg_customer_reference.filter("dedup_rank = 1").select(
            "customer_id",
            "customer_hq_id",
            *named_columns(status_code="customer_status"),
        )
        products = master_data.stg_product_master.filter("dedup_rank = 1")
        members = {
            "customers": customers,
            "products": products.select("item_id", "commodity_id"),
        }
        keyed_dimensions = run_concurrently(
            self.spark, lambda dim: self.keys[dim].assign(members[dim]), members
        )
        return master_data.with_contract(
            facts.with_dimension_keys(lines, *keyed_dimensions)
        )


def _build_change_log(changed: DataFrame) -> DataFrame:
    dimensions_unchanged = " AND ".join(
        f"new.{column} <=> old.{column}" for column in _DIMENSION_COLUMNS
    )
    change_type = f"""CASE
        WHEN new IS NULL THEN 'removed'
        WHEN NOT new.contract_fob <=> old.contract_fob THEN 'repriced'
        WHEN NOT ({dimensions_unchanged}) THEN 'reassigned'
    END"""
    variances = (f"coalesce({version}.total_variance, 0)" for version in ("new", "old"))
    return changed.select(
        *(f"old.{column}" for column in (*LINE_KEY, "ship_date")),
        *named_columns(change_type=change_type),
        *(f"new.{column}" for column in _DIMENSION_COLUMNS),
        *named_columns(
            prior_contract_fob="old.contract_fob", contract_fob="new.contract_fob"
        ),
        *named_columns(variance_change=subtract_amounts(*variances)),
    ).filter("change_type IS NOT NULL")
