"""Run the warehouse pipeline, from raw inputs to exported reports."""

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from coldlane.functions.columns import named_columns
from coldlane.operators.concurrency import run_concurrently
from coldlane.operators.joins import union_all
from coldlane.operators.sizing import use_smaller_splits
from coldlane.plans.phases import LAYERS, Phase, get_layer_tables
from coldlane.plans.run_log import FAIL, PASS, STARTED, RunLog
from coldlane.quality import gates
from coldlane.quality.measures import compute_control_totals
from coldlane.quality.reconciliation import reconcile
from coldlane.sources import filesystem
from coldlane.sources.inputs import empty_table
from coldlane.sources.raw_layer import RawSource, LoadStage
from coldlane.sources.store import TableStore
from coldlane.warehouse.model import Warehouse
from coldlane.warehouse.policy import Policy

log = logging.getLogger(__name__)

RECONCILIATION_TABLE = "reconciliation"
EXPORT_FOLDER = "exports"
LOG_FOLDER = "run_log"

_GATES = {
    Phase.STAGING: gates.staging_gate,
    Phase.DIMENSIONS: gates.dimension_gate,
    Phase.FACTS: gates.fact_gate,
    Phase.CALCULATIONS: gates.calculation_gate,
}


class RunFailed(RuntimeError):
    """Raised when a phase fails, aborting the run. The original error is chained as the cause."""

    def __init__(self, phase: Phase):
        super().__init__(f"phase {phase.value} ({phase.name.lower()}) failed")
        self.phase = phase


class WarehouseRun:
    """One attempt to build the warehouse from ``source`` in ``store``.

    Each phase reads the tables written by earlier phases and overwrites its own, so any phase can
    be run in isolation or rerun, and a new process can resume an interrupted run.
    """

    def __init__(
        self,
        source: RawSource,
        store: TableStore,
        policy: Policy | None = None,
        model: type[Warehouse] = Warehouse,
    ):
        self.source = source
        self.store = store
        self.policy = policy
        self.model = model
        self.log = RunLog(store.spark, store.path(LOG_FOLDER))
        self.attempt = self.log.last_attempt() + 1

    def run(self, phases: Iterable[Phase] = Phase) -> None:
        """Run the given phases, by default all ten. Raises :class:`RunFailed` on failure."""
        filesystem.claim_folder(self.store.spark, self.store.root)
        for phase in sorted(phases):
            self.log.append(self.attempt, phase, None, STARTED)
            try:
                self._logged(phase, None, partial(self._run_phase, phase))
            except Exception as error:
                raise RunFailed(phase) from error

    def unfinished_phases(self) -> list[Phase]:
        """Return the phases left to run. Restarting a phase invalidates it and all later ones."""
        last_completed = 0
        for phase, status in self.log.phase_history():
            if status == STARTED:
                last_completed = min(last_completed, phase - 1)
            elif status == PASS and last_completed == phase - 1:
                last_completed = phase
        return [phase for phase in Phase if phase > last_completed]

    def warehouse(self, before: Phase = Phase.RECONCILIATION) -> Warehouse:
        """Return a warehouse backed by the layers written in phases earlier than ``before``."""
        warehouse = self.model(
            self.store.spark, partial(self.source.read_input, self.store), self.policy
        )
        for phase in LAYERS:
            if phase < before:
                for table in get_layer_tables(phase):
                    warehouse.attach(table, partial(self.store.read, table))
        return warehouse

    def raw_row_counts(self) -> DataFrame:
        """Return the number of rows that this attempt loaded into each raw table."""
        load_passed = f"attempt = {self.attempt} AND phase = {Phase.LOAD.value} AND status = '{PASS}'"
        steps = self.log.read().filter(f"{load_passed} AND step IS NOT NULL")
        latest_row_count = named_columns(row_count="max_by(row_count, logged_at)")
        return steps.groupBy(*named_columns(table_name="step")).agg(*latest_row_count)

    def table_totals(self) -> DataFrame:
        """Return the phase, row count, revenue and variance per table, from staging to reports."""
        return union_all(
            compute_control_totals(
                {table: self.store.read(table) for table in get_layer_tables(phase)}
            ).select(
                "table_name",
                *named_columns(phase=str(phase.value)),
                "row_count",
                "revenue_sum",
                "variance_sum",
            )
            for phase in LAYERS
        )

    def gate(self, phase: Phase) -> DataFrame:
        """Return the quality gate metrics for validating a stored layer before it is used."""
        warehouse = self.warehouse(before=Phase(phase + 1))
        if phase in _GATES:
            return _GATES[phase](warehouse)
        return gates.non_empty_gate(warehouse, get_layer_tables(phase))

    def _run_phase(self, phase: Phase) -> int:
        rows_written = 0
        with filesystem.scratch_scope(), use_smaller_splits(self.store.spark):
            for stage in self._waves(phase):
                write_table = partial(self._store_table, phase, stage)
                rows_written += sum(
                    run_concurrently(self.store.spark, write_table, stage)
                )
        if phase is Phase.RECONCILIATION:
            for check in (
                self.store.read(RECONCILIATION_TABLE)
                .filter("status <> 'PASS'")
                .collect()
            ):
                log.warning(
                    "reconciliation check %s needs investigating", check.check_name
                )
        return rows_written

    def _waves(self, phase: Phase) -> list[LoadStage]:
        warehouse = self.warehouse(before=phase)

        def build_stage(tables: Iterable[str], folder: str = "") -> LoadStage:
            return {folder + name: partial(warehouse.get, name) for name in tables}

        match phase:
            case Phase.CREATE:
                spark = self.store.spark
                schemas = self.source.schemas()
                # A table that the load will overwrite keeps its rows until the load succeeds.
                tables_to_create = [
                    t
                    for t in schemas
                    if t in self.source.unloaded or not self.store.has(t)
                ]
                return [
                    {
                        name: partial(empty_table, spark, schemas[name])
                        for name in tables_to_create
                    }
                ]
            case Phase.LOAD:
                return self.source.loads(self.store)
            case Phase.RECONCILIATION:
                return [{RECONCILIATION_TABLE: partial(reconcile, warehouse)}]
            case Phase.EXPORT:
                return [
                    build_stage(
                        get_layer_tables(Phase.REPORTS), folder=f"{EXPORT_FOLDER}/"
                    )
                ]
            case _:
                return [build_stage(tables) for tables in LAYERS[phase]]

    def _store_table(self, phase: Phase, stage: LoadStage, name: str) -> int:
        return self._logged(
            phase, name, lambda: self.store.write(name, stage[name]()).count()
        )

    def _logged(self, phase: Phase, step: str | None, action: Callable[[], int]) -> int:
        """Run ``action``, log its outcome and return the number of rows it wrote."""
        try:
            row_count = action()
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}".splitlines()[0]
            self.log.append(self.attempt, phase, step, FAIL, error=error_message)
            raise
        self.log.append(self.attempt, phase, step, PASS, row_count)
        log.info("phase %d, %s: %d rows", phase, step or "all steps", row_count)
        return row_count
