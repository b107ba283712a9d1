"""Exception resolution workflow: applies staff decisions across runs and builds owner worklists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, split, struct, when

from coldlane.functions.columns import is_null_or_not_in, named_columns
from coldlane.functions.freight import freight_loss_band
from coldlane.functions.parsing import normalize_code, parse_timestamp
from coldlane.functions.sales import pricing_loss_band
from coldlane.operators.joins import lookup
from coldlane.operators.lineage import materialize_if_large
from coldlane.operators.ranking import with_sequence_number
from coldlane.operators.sizing import use_smaller_splits
from coldlane.sources.filesystem import scratch_scope
from coldlane.sources.store import TableStore
from coldlane.warehouse.exceptions import lookup_kind_attribute

STATUSES = ("OPEN", "IN_REVIEW", "SUPPRESSED", "ESCALATED", "RESOLVED")
ACTIONABLE_STATUSES = ("OPEN", "IN_REVIEW", "ESCALATED")
CURRENCY = "USD"

LOG = "exception_log"
REJECTS = "unusable_decisions"
WORKLISTS = "exception_worklists"
_CLASSIFICATION_COLUMNS = ("exception_type", "severity", "owner_domain")
_FINDING_COLUMNS = (
    *_CLASSIFICATION_COLUMNS,
    "last_run",
    "occurrences",
    "financial_impact",
)


class ExceptionWorkflow:
    """A log of every exception ever detected, with its status derived from runs and decisions.

    An exception that is no longer detected is resolved. Otherwise the latest staff decision applies,
    even if it predates the exception. A decision cannot resolve an exception that is still detected.
    """

    def __init__(self, store: TableStore):
        self.store = store

    @scratch_scope()
    def merge(self, run: int, exception_log: DataFrame, decisions: DataFrame) -> None:
        """Merge a run's full exception log and all decisions received so far.

        Run numbers must be consecutive. Repeating the latest run is idempotent.
        """
        aggregations = named_columns(
            last_run=str(run),
            occurrences="count(*)",
            financial_impact="sum(financial_impact)",
        )
        detected = exception_log.groupBy("exception_id", *_CLASSIFICATION_COLUMNS).agg(
            *aggregations
        )
        validated = materialize_if_large(_validate_decisions(decisions))
        log = self.store.write(
            LOG,
            _merge_exception_log(
                self._before(run), detected, _get_latest_valid_decisions(validated), run
            ),
        )

        joined = lookup(
            validated, log.select("exception_id", "first_run"), "exception_id"
        )
        reason = named_columns(
            reason="coalesce(fault, IF(first_run IS NULL, 'UNKNOWN_EXCEPTION', NULL))"
        )
        with_reason = joined.select(*decisions.columns, *reason)
        self.store.write(REJECTS, with_reason.filter("reason IS NOT NULL"))

    def read(self) -> DataFrame:
        """Read the exception log."""
        return self.store.read(LOG)

    def unusable_decisions(self) -> DataFrame:
        """Return decisions that are invalid or match no logged exception, with the ``reason``."""
        return self.store.read(REJECTS)

    @scratch_scope()
    def route(self) -> DataFrame:
        """Overwrite all worklists, partitioned by recipient, and return the written table."""
        with use_smaller_splits(self.store.spark):
            return self.store.write(WORKLISTS, build_worklists(self.read()))

    def _before(self, run: int) -> DataFrame | None:
        """Return the existing log, if any. Raise unless ``run`` is its latest run or the next."""
        if not self.store.has(LOG):
            return None
        log = self.read().withColumn("states", split("status_history", ">"))
        for (latest_run,) in log.selectExpr("first_run + size(states) - 1").take(1):
            if run not in (latest_run, latest_run + 1):
                raise ValueError(f"run {run} cannot follow run {latest_run}")
        return log


def build_worklists(log: DataFrame) -> DataFrame:
    """Return actionable exceptions, ranked per recipient with the largest loss first."""
    recipient = "IF(resolution_status = 'ESCALATED', 'SENIOR_REVIEW', owner_domain)"
    pending = log.filter(col("resolution_status").isin(*ACTIONABLE_STATUSES))
    pending = pending.select(
        "*", *named_columns(recipient=recipient, loss="coalesce(financial_impact, 0)")
    )
    # Number all worklists in one global sort, since there are too few recipients to partition by.
    sort_columns = ["recipient", "loss", "exception_type", "exception_id"]
    numbered = with_sequence_number(pending, "number", sort_columns)
    offsets = broadcast(
        numbered.groupBy("recipient").agg(*named_columns(first_number="min(number)"))
    )

    exception_type = col("exception_type")
    impact_band = when(
        exception_type == "NEGATIVE_FOB_VARIANCE", pricing_loss_band("financial_impact")
    ).when(
        exception_type == "NEGATIVE_FREIGHT_MARGIN",
        freight_loss_band("financial_impact"),
    )
    impact_note = f"""CASE
        WHEN financial_impact IS NOT NULL THEN concat(
            impact_band, ' impact: ', IF(financial_impact < 0, '-', ''),
            round(abs(financial_impact), 2), ' {CURRENCY}.')
        WHEN exception_type = 'MISSING_CONTRACT_PRICING'
            THEN 'The impact is unknown until a contract price exists.'
        ELSE exception_description
    END"""
    return (
        lookup(numbered, offsets, "recipient", match_nulls=True)
        .select(
            "*",
            lookup_kind_attribute("exception_description"),
            *named_columns(impact_band=impact_band),
        )
        .select(
            "recipient",
            *named_columns(list_position="number - first_number + 1"),
            "exception_id",
            *_CLASSIFICATION_COLUMNS,
            "resolution_status",
            "occurrences",
            "financial_impact",
            *named_columns(impact_currency=lit(CURRENCY)),
            "impact_band",
            "exception_description",
            *named_columns(impact_note=impact_note),
            lookup_kind_attribute("resolution_guidance"),
            "note",
            "resolver",
        )
    )


def _validate_decisions(decisions: DataFrame) -> DataFrame:
    """Add the normalized ``state``, the parsed ``time`` and any validation error as ``fault``."""
    validation_error = f"""CASE
        WHEN exception_id IS NULL THEN 'MISSING_EXCEPTION_ID'
        WHEN {is_null_or_not_in("state", STATUSES)} THEN 'UNKNOWN_STATUS'
        WHEN time IS NULL THEN 'UNREADABLE_TIME'
    END"""
    parsed = decisions.select(
        "*",
        *named_columns(
            state=normalize_code("status"), time=parse_timestamp("decided_at")
        ),
    )
    return parsed.select("*", *named_columns(fault=validation_error))


def _get_latest_valid_decisions(validated: DataFrame) -> DataFrame:
    """Return the latest valid decision per exception. Aggregating scales to any group size."""
    latest = "max(struct(time, decision_id, state, note, resolver))"
    valid = validated.filter("fault IS NULL")
    return valid.groupBy("exception_id").agg(
        *named_columns(decisions="count(*)", standing=latest)
    )


def _merge_exception_log(
    existing: DataFrame | None,
    detected: DataFrame,
    latest_decisions: DataFrame,
    run: int,
) -> DataFrame:
    merged = detected.select("exception_id", struct(*_FINDING_COLUMNS).alias("finding"))
    if existing is None:
        merged = merged.select(
            "*", *named_columns(first_run=str(run), states="array()")
        )
    else:
        previous = existing.select(
            "exception_id",
            "first_run",
            "states",
            struct(*_FINDING_COLUMNS).alias("old"),
        )
        merged = merged.join(previous, "exception_id", "full").select(
            "exception_id",
            *named_columns(
                finding="coalesce(finding, old)",
                first_run=f"coalesce(first_run, {run})",
            ),
            *named_columns(
                states=f"coalesce(slice(states, 1, {run} - first_run), array())"
            ),
        )
    status = f"""CASE
        WHEN finding.last_run < {run} THEN 'RESOLVED'
        WHEN standing.state <> 'RESOLVED' THEN standing.state
        ELSE 'OPEN'
    END"""
    return merged.join(latest_decisions, "exception_id", "left").select(
        "exception_id",
        *(f"finding.{column}" for column in _CLASSIFICATION_COLUMNS),
        "first_run",
        *(
            f"finding.{column}"
            for column in _FINDING_COLUMNS
            if column not in _CLASSIFICATION_COLUMNS
        ),
        *named_columns(
            resolution_status=status,
            status_history=f"concat_ws('>', array_append(states, {status}))",
            decision_count="coalesce(decisions, 0)",
            note="standing.note",
            resolver="standing.resolver",
            decided_at="standing.time",
        ),
    )
