"""Incremental carrier freight summary that recomputes only the months a delivery affects."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from coldlane.functions.columns import named_columns
from coldlane.functions.dates import MONTH_COLUMNS, in_calendar, calendar_month_columns
from coldlane.incremental.deliveries import DeliveryLog, DeliveryExtract
from coldlane.operators.joins import selective_semi_join
from coldlane.operators.lineage import materialize_if_large
from coldlane.sources import filesystem
from coldlane.sources.inputs import empty_table
from coldlane.sources.schemas import INPUT_SCHEMAS
from coldlane.warehouse import calculations, staging
from coldlane.warehouse.policy import Policy

Month = tuple[int, int]

_SUMMARY_TABLE = "summary"


class MonthlyFreightTable:
    """A persisted freight summary per carrier and month, partitioned by month.

    Late-arriving rows can change a past month: a new load adds to it, a duplicate bill invalidates
    the original, and a sales line can change a load from pickup to delivered. Each delivery's loads
    and the load modes derived from its lines are stored, so earlier sales lines are never reread.
    """

    def __init__(self, spark: SparkSession, root: str, policy: Policy | None = None):
        self.spark = spark
        self.root = root
        self.folder = f"{root}/{_SUMMARY_TABLE}"
        self.deliveries = DeliveryLog(spark, root)
        self.policy = policy or Policy()

    def apply(
        self, name: str, freight_loads: DataFrame, order_lines: DataFrame
    ) -> list[Month]:
        """Apply a delivery and return the recomputed months. Skip an already applied ``name``."""
        if name in self.deliveries.applied():
            return []
        # Sort by date so that scans can use Parquet statistics to skip unaffected months.
        sorted_loads = staging.parse_loads(freight_loads).sortWithinPartitions(
            "load_date"
        )
        loads = self.deliveries.add_extract("loads", sorted_loads)
        modes = self.deliveries.add_extract("modes", staging.load_modes(order_lines))
        months = _get_affected_months(loads, modes)
        if months:
            with filesystem.scratch_scope():
                self._replace(
                    months, self._summarize(months, loads.whole(), modes.whole())
                )
        self.deliveries.record(name)
        return months

    def read(self) -> DataFrame:
        """Read the summary, or return an empty DataFrame with its schema if there is no data."""
        empty_loads = staging.parse_loads(
            empty_table(self.spark, INPUT_SCHEMAS["freight_loads"])
        )
        empty_modes = staging.load_modes(
            empty_table(self.spark, INPUT_SCHEMAS["order_lines"])
        )
        empty_summary = self._summarize([], empty_loads, empty_modes)
        if not filesystem.exists(self.spark, self.folder):
            return empty_summary
        return (
            self.spark.read.schema(empty_summary.schema)
            .parquet(self.folder)
            .select(*empty_summary.columns)
        )

    def _summarize(
        self, months: list[Month], loads: DataFrame, modes: DataFrame
    ) -> DataFrame:
        """Recompute the summary for ``months``. Duplicate loads are detected across all months."""
        month_filter = reduce(or_, map(_load_date_in_month, months), lit(False))
        load_ids = materialize_if_large(
            loads.filter(month_filter).select("load_id").distinct()
        )
        top_priority_modes = (
            selective_semi_join(modes, load_ids, "load_id")
            .groupBy("load_id")
            .agg(*named_columns(mode_strength="max(mode_strength)"))
        )
        staged = staging.stage_loads(
            selective_semi_join(loads, load_ids, "load_id"), top_priority_modes
        )
        return calculations.build_freight_summary(
            staged.filter("is_clean = 1").filter(month_filter),
            self.policy.fiscal_start_month,
            carrier=["carrier_id"],
        )

    def _replace(self, months: list[Month], summary: DataFrame) -> None:
        """Write all month partitions, then swap them in. A month without clean loads has none."""
        with filesystem.draft_folder(self.spark, self.root) as temp_path:
            summary.hint("rebalance", *MONTH_COLUMNS).write.partitionBy(
                *MONTH_COLUMNS
            ).parquet(temp_path)
            for year, month in months:
                partition = f"calendar_year={year}/calendar_month={month}"
                filesystem.archive_path(
                    self.spark, self.root, f"{_SUMMARY_TABLE}/{partition}"
                )
                if filesystem.exists(self.spark, f"{temp_path}/{partition}"):
                    filesystem.move(
                        self.spark,
                        f"{temp_path}/{partition}",
                        f"{self.folder}/{partition}",
                    )


def _load_date_in_month(month: Month) -> Column:
    first_day = "make_date({}, {}, 1)".format(*month)
    return expr(f"load_date >= {first_day} AND load_date <= last_day({first_day})")


def _get_affected_months(loads: DeliveryExtract, modes: DeliveryExtract) -> list[Month]:
    """Collect the months of all loads the new rows reference (at most the calendar's 132)."""
    load_ids = loads.new.select("load_id").union(modes.new.select("load_id")).distinct()
    affected_loads = selective_semi_join(
        loads.whole().filter(in_calendar("load_date")), load_ids, "load_id"
    )
    return sorted(
        map(
            tuple,
            affected_loads.select(*calendar_month_columns("load_date"))
            .distinct()
            .collect(),
        )
    )
