"""Upserts and deletes on plain Parquet, for incrementally updated tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coldlane.functions.columns import named_columns
from coldlane.operators.joins import lookup, union_all
from coldlane.operators.lineage import materialize_if_large
from coldlane.sources import filesystem
from coldlane.sources.store import MissingTableError


class KeyedTable:
    """A merge-on-read table with one row per key, updated by committing revisions numbered from 1.

    Each revision is a directory of changed rows, so write cost scales with the change rather than
    the table. A revision becomes visible only once its write completes. Recommitting the latest
    revision replaces it, or leaves it unchanged if the write fails, so an interrupted commit is
    safe to retry. The current rows are periodically compacted into a snapshot, after which readers
    skip all older directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self.root = root
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def last_revision(self) -> int:
        """Return the latest committed revision number, or 0 if there is none."""
        return self._last_finished("revision")

    def commit(
        self,
        revision: int,
        *,
        inserts: DataFrame | None = None,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Commit a revision. Keys must be unique within the revision.

        Args:
            inserts: Rows whose keys are known to be new, so readers need not check older rows.
            upserts: Rows to insert, replacing any existing row with the same key.
            deletes: Keys to delete, if they exist.
        """
        changes_df = union_all(
            df.withColumn("_change", lit(change_type))
            for change_type, df in (
                ("insert", inserts),
                ("upsert", upserts),
                ("delete", deletes),
            )
            if df is not None
        )
        self._write("revision", revision, changes_df)
        if revision % self.snapshot_every == 0:
            snapshot_df = self._rows(
                self._last_finished("snapshot", below=revision), revision
            )
            self._write("snapshot", revision, snapshot_df)

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the current rows, or the table's state just prior to revision ``before``."""
        revision = self._last_finished("revision", before)
        if revision == 0:
            raise MissingTableError(f"no finished revision in {self.root}")
        return self._rows(self._last_finished("snapshot", before), revision).drop(
            "_change"
        )

    def _rows(self, snapshot: int, revision: int) -> DataFrame:
        """Merge changes through ``revision`` into ``snapshot``, or revision 1 if there is none."""
        kind, start = ("snapshot", snapshot) if snapshot else ("revision", 1)
        base_df = self.spark.read.parquet(self._folder(kind, start)).filter(
            "_change <> 'delete'"
        )
        paths = [
            self._folder("revision", rev) for rev in range(start + 1, revision + 1)
        ]
        if not paths:
            return base_df

        reader = self.spark.read.schema(base_df.schema).option(
            "basePath", f"{self.root}/revisions"
        )
        changes_df = reader.parquet(*paths)
        versions_df = union_all(
            [base_df.withColumn("revision", lit(start)), changes_df]
        )
        # With inserts excluded, the set of changed keys is usually small enough to broadcast.
        superseding_df = changes_df.filter("_change <> 'insert'")
        return lookup(
            versions_df.filter("_change <> 'delete'"),
            materialize_if_large(
                superseding_df.select(
                    *self.key, *named_columns(superseded_in="revision")
                )
            ),
            self.key,
            "left_anti",
            match_nulls=True,
            where="revision < superseded_in",
        ).drop("revision")

    def _write(self, kind: str, revision: int, df: DataFrame) -> None:
        with filesystem.replacing(
            self.spark, self.root, _partition_path(kind, revision)
        ) as staging_dir:
            df.write.parquet(staging_dir)

    def _folder(self, kind: str, revision: int) -> str:
        return f"{self.root}/{_partition_path(kind, revision)}"

    def _last_finished(self, kind: str, below: float = float("inf")) -> int:
        names = filesystem.list_names(self.spark, f"{self.root}/{kind}s")
        revisions = [
            int(name.partition("=")[2]) for name in names if name.startswith(f"{kind}=")
        ]
        for rev in sorted(revisions, reverse=True):
            if rev < below and filesystem.is_write_complete(
                self.spark, self._folder(kind, rev)
            ):
                return rev
        return 0


def _partition_path(kind: str, revision: int) -> str:
    return f"{kind}s/{kind}={revision}"
