"""Streaming ingestion of sales lines into the raw table."""

from pyspark.sql import DataFrame

from coldlane.functions.columns import flag_columns, named_columns
from coldlane.sources import loaders
from coldlane.sources.csv_exports import blank_to_null
from coldlane.streaming.jobs import Feed


class LineIngest(Feed):
    """Append each incoming line exactly once, as either an accepted or a rejected record.

    Both are partitions of one table, so they are committed atomically and their row counts always
    reconcile with the input.
    """

    def __init__(self, order_lines: DataFrame, root: str):
        typed_lines = loaders.cast_sales_lines(blank_to_null(order_lines))
        flagged_lines = typed_lines.select(
            "*", *flag_columns(accepted=loaders.IS_LOADABLE)
        )
        super().__init__(flagged_lines, root, partition_by=["accepted"])

    def raw_lines(self) -> DataFrame:
        """Return the raw table of accepted lines, which have both an order ID and a load ID."""
        return self.read().filter("accepted = 1").drop("accepted")

    def rejects(self) -> DataFrame:
        """Return the rejected lines, to be sent back to the source system."""
        return self.read().filter("accepted = 0").drop("accepted")

    def receipts(self) -> DataFrame:
        """Return received, accepted and rejected row counts and accepted quantity per batch."""
        counts = named_columns(
            received_rows="count(*)",
            accepted_rows="count_if(accepted = 1)",
            rejected_rows="count_if(accepted = 0)",
            accepted_qty="sum(IF(accepted = 1, qty, NULL))",
        )
        return self.read().groupBy("batch_id").agg(*counts)
