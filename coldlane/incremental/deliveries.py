"""Tracking of the deliveries applied to a table and the extracts that later deliveries need."""

from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from coldlane.sources import filesystem


class DeliveryExtract(NamedTuple):
    """Rows extracted from the current delivery and from all earlier deliveries."""

    new: DataFrame
    earlier: DataFrame

    def whole(self) -> DataFrame:
        """Return the union of the earlier and new rows."""
        return self.earlier.unionByName(self.new)


class DeliveryLog:
    """A log of the deliveries applied to one table, numbered from 1, with extracts of their rows.

    Recording a delivery is the final step. Until then its number is reused, so a retry overwrites
    any partial output from an interrupted attempt.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def applied(self) -> list[str]:
        """Return the names of the applied deliveries, oldest first."""
        files = filesystem.list_names(self.spark, f"{self.root}/applied")
        return [unquote(name.partition("-")[2]) for name in files if name[0].isdigit()]

    def next_number(self) -> int:
        """Return the sequence number of the delivery being applied."""
        return len(self.applied()) + 1

    def add_extract(self, extract_name: str, df: DataFrame) -> DeliveryExtract:
        """Write ``df`` as the current delivery's extract and return it with all earlier ones."""
        delivery_number = self.next_number()
        extract_path = f"{self.root}/{extract_name}"
        with filesystem.replacing(
            self.spark, self.root, f"{extract_name}/delivery={delivery_number}"
        ) as temp_path:
            df.write.parquet(temp_path)
        reader = self.spark.read.schema(df.schema)
        earlier = (
            reader.parquet(extract_path)
            .filter(f"delivery < {delivery_number}")
            .drop("delivery")
        )
        return DeliveryExtract(
            reader.parquet(f"{extract_path}/delivery={delivery_number}"), earlier
        )

    def record(self, name: str) -> None:
        """Write the marker file that records the current delivery as complete."""
        path = f"{self.root}/applied/{self.next_number():09d}-{quote(name, safe='')}"
        filesystem.create_text_file(self.spark, path, f"{name}\n")
