"""Tests for staff decisions across runs and worklist routing. All notes and names are synthetic."""

from datetime import datetime

import pytest

from coldlane import TableStore
from coldlane.incremental.exception_workflow import ExceptionWorkflow
from coldlane.operators.lineage import materialize
from tests.builders import decision, line, load, table, values, make_warehouse
from tests.comparison import assert_same_table

DECISIONS = [
    decision(decision_id=1, exception_id="NFM-A", status=" escalated"),
    decision(decision_id=2, exception_id="NFM-A", decided_at="3/11/2024 23:59"),
    decision(decision_id=3, exception_id="NFM-B"),
    decision(decision_id=4, exception_id="NFM-B", status="RESOLVED", note="Rebilled"),
    decision(decision_id=5, exception_id="NFM-C", status="SUPPRESSED"),
    decision(decision_id=6, exception_id="NFM-A", status="CLOSED"),
    decision(decision_id=7, exception_id="NFM-A", decided_at="soon"),
    decision(decision_id=8, exception_id="nfm-a"),
]


@pytest.fixture(scope="module")
def log(spark):
    costs = {"A": "1100", "B": "1100.005", "C": "1001", "D": "4000"}
    loads = [
        load(load_id=load_id, load_shipping_cost=cost)
        for load_id, cost in costs.items()
    ]
    lines = [line(item_id="P2"), line(qty=0)]
    return materialize(
        make_warehouse(spark, freight_loads=loads, order_lines=lines).exc_master
    )


def test_status_tracks_detected_exceptions_and_latest_decisions(spark, log, tmp_path):
    def merge_run(run_id: int, load_ids: str, decisions: list[dict]) -> None:
        exceptions_df = log.filter(log.primary_id.isin(*load_ids))
        workflow.merge(
            run_id, exceptions_df, table(spark, "exception_decisions", decisions)
        )

    workflow = ExceptionWorkflow(TableStore(spark, str(tmp_path)))
    merge_run(1, "ABD", [])
    merge_run(2, "B", DECISIONS[:3])
    merge_run(3, "ABC", DECISIONS)
    snapshot = workflow.read().toArrow()
    merge_run(3, "ABC", DECISIONS)
    assert_same_table(workflow.read(), snapshot)

    final_df = workflow.read()
    assert values(
        final_df, "exception_id", "last_run", "status_history", "decision_count"
    ) == [
        ("NFM-A", 3, "OPEN>RESOLVED>ESCALATED", 2),
        ("NFM-B", 3, "OPEN>IN_REVIEW>OPEN", 2),
        ("NFM-C", 3, "SUPPRESSED", 1),
        ("NFM-D", 1, "OPEN>RESOLVED>RESOLVED", 0),
    ]
    assert values(final_df, "note", "decided_at")[-1] == (
        "Rebilled",
        datetime(2024, 3, 12, 9, 30),
    )
    reasons = dict(values(workflow.unusable_decisions(), "decision_id", "reason"))
    assert reasons == {
        6: "UNKNOWN_STATUS",
        7: "UNREADABLE_TIME",
        8: "UNKNOWN_EXCEPTION",
    }
    with pytest.raises(ValueError, match="cannot follow"):
        merge_run(2, "B", [])


def test_routes_numbered_worklists_by_recipient_and_removes_stale_partitions(
    spark, log, tmp_path
):
    workflow = ExceptionWorkflow(TableStore(spark, str(tmp_path)))
    decisions_df = table(spark, "exception_decisions", DECISIONS)
    workflow.merge(1, log, decisions_df)
    assert values(workflow.route(), "recipient", "list_position", "impact_note") == [
        (
            "CONTRACT_MANAGEMENT",
            1,
            "The impact is unknown until a contract price exists.",
        ),
        ("DATA_OPERATIONS", 1, "The line has no positive number of cases."),
        ("FREIGHT_OPERATIONS", 1, "Critical impact: -3000.00 USD."),
        ("FREIGHT_OPERATIONS", 2, "Medium impact: -100.01 USD."),
        ("SENIOR_REVIEW", 1, "Low impact: -100.00 USD."),
    ]
    assert len(list(tmp_path.glob("exception_worklists/part=*"))) == 4

    workflow.merge(2, log.filter("primary_id = 'A'"), decisions_df)
    assert values(workflow.route(), "recipient") == ["SENIOR_REVIEW"]
    assert len(list(tmp_path.glob("exception_worklists/part=*"))) == 1
