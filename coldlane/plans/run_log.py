"""The log of all warehouse build attempts, stored alongside the warehouse tables."""

import json
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from coldlane.sources import filesystem

STARTED, PASS, FAIL = "STARTED", "PASS", "FAIL"

_SCHEMA = (
    "entry int, attempt int, phase int, step string, status string, row_count bigint, error string,"
    " logged_at timestamp"
)


class RunLog:
    """An append-only log of phase and step statuses.

    Each entry is its own small JSON file, because object stores do not support appends and a run
    can crash at any time. An entry without a ``step`` applies to the whole phase.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._entries = len(self._files())
        self._lock = Lock()

    def append(
        self,
        attempt: int,
        phase: int,
        step: str | None,
        status: str,
        row_count: int | None = None,
        error: str | None = None,
    ) -> None:
        """Append an entry to the log."""
        entry = {
            "attempt": attempt,
            "phase": phase,
            "step": step,
            "status": status,
            "row_count": row_count,
            "error": error,
            "logged_at": datetime.now(UTC).isoformat(),
        }
        with self._lock:
            entry_id = self._entries + 1
            payload = json.dumps({"entry": entry_id, **entry})
            filesystem.create_text_file(
                self.spark, f"{self.folder}/{entry_id:09d}.json", f"{payload}\n"
            )
            self._entries = entry_id

    def read(self) -> DataFrame:
        """Read all log entries."""
        return self.spark.read.schema(_SCHEMA).json(self.folder)

    def phase_outcomes(self) -> DataFrame:
        """Return the final status and number of rows written for each phase of each attempt."""
        outcomes = self.read().filter(f"step IS NULL AND status <> '{STARTED}'")
        return outcomes.select("attempt", "phase", "status", "row_count")

    def phase_history(self) -> list[tuple[int, str]]:
        """Return ``(phase, status)`` for every phase start and end event, oldest first."""
        if not self._files():
            return []
        entries = (
            self.read()
            .filter("step IS NULL")
            .select("entry", "phase", "status")
            .collect()
        )
        return [(phase, status) for _, phase, status in sorted(entries)]

    def last_attempt(self) -> int:
        """Return the attempt number of the latest entry, or 0 if the log is empty."""
        files = self._files()
        if not files:
            return 0
        return (
            self.spark.read.schema(_SCHEMA)
            .json(f"{self.folder}/{files[-1]}")
            .first()
            .attempt
        )

    def _files(self) -> list[str]:
        names = filesystem.list_names(self.spark, self.folder)
        return [name for name in names if name.endswith(".json")]
