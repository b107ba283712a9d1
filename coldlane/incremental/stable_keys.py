"""Surrogate keys that remain stable as master data grows."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.functions.columns import named_columns
from coldlane.operators.joins import lookup, anti_join
from coldlane.operators.lineage import materialize
from coldlane.operators.ranking import with_sequence_number
from coldlane.sources.keyed_table import KeyedTable


class SurrogateKeyRegistry:
    """A persisted id-to-surrogate-key mapping. New ids get the next keys, in code point order."""

    def __init__(self, spark: SparkSession, root: str, id_column: str, key: str):
        self.table = KeyedTable(spark, root, [id_column])
        self.id_column = id_column
        self.key = key

    def assign(self, members: DataFrame) -> DataFrame:
        """Add surrogate keys to already distinct ``members``, dropping null ids and saving new keys."""
        members = materialize(members.dropna(subset=self.id_column))
        new_ids = members.select(self.id_column)
        max_key = 0
        if revision := self.table.last_revision():
            existing = self.table.read()
            new_ids = anti_join(new_ids, existing, self.id_column)
            max_key = existing.count()
        if not revision or not new_ids.isEmpty():
            numbered = with_sequence_number(new_ids, "place", [self.id_column])
            new_keys = numbered.select(
                self.id_column, *named_columns(**{self.key: f"{max_key} + place"})
            )
            self.table.commit(revision + 1, inserts=new_keys)
        return lookup(members, self.table.read(), self.id_column, "inner")
