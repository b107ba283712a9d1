"""Tests that incrementally updated tables match a full rebuild after every batch."""

import pytest

from coldlane import Warehouse
from coldlane.incremental.customer_dimension import CustomerDimensionTable
from coldlane.incremental.deliveries import DeliveryLog
from coldlane.incremental.exception_history import ExceptionHistory
from coldlane.incremental.freight_months import MonthlyFreightTable
from coldlane.incremental.sales_fact import SalesFactTable
from coldlane.sources.inputs import read_input
from coldlane.warehouse import staging
from tests.builders import customer, line, load, product, table, values, make_warehouse
from tests.comparison import assert_same_table

BATCH_BOUNDARIES = ["", "2024-03", "2024-09", "3000"]


def crash_before_commit(monkeypatch, update) -> None:
    """Run an update that fails after writing its data but before committing to the delivery log."""

    def fail_commit(*_):
        raise OSError("the job was killed")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(DeliveryLog, "record", fail_commit)
        update()


def test_sales_fact_matches_full_rebuild_after_each_batch(spark, messy_dir, tmp_path):
    warehouse = Warehouse.over(spark, messy_dir)
    lines = warehouse.input("order_lines")
    fact = SalesFactTable(spark, str(tmp_path))
    for start, end in zip(BATCH_BOUNDARIES, BATCH_BOUNDARIES[1:], strict=False):
        cumulative = lines.filter(f"batch_id < '{end}'")
        fact.apply(end, cumulative.filter(f"batch_id >= '{start}'"), warehouse)
        assert_same_table(
            fact.read(), warehouse.sales_fact_of(staging.clean_sales_lines(cumulative))
        )


def test_late_duplicate_invalidates_key_across_crash_and_retry(
    spark, tmp_path, monkeypatch
):
    warehouse = make_warehouse(spark)
    first_batch = [
        line(sales_id="kept"),
        line(sales_id="withdrawn"),
        line(sales_id="dirty", qty=0),
    ]
    second_batch = [
        line(sales_id="withdrawn", qty=None),
        line(sales_id="dirty"),
        line(sales_id="late"),
    ]

    def apply_batch(name, lines):
        batch_df = table(spark, "order_lines", lines)
        SalesFactTable(spark, str(tmp_path)).apply(name, batch_df, warehouse)

    apply_batch("week 1", first_batch)
    crash_before_commit(monkeypatch, lambda: apply_batch("2024/03 06:00", second_batch))
    apply_batch("2024/03 06:00", second_batch)
    apply_batch("week 1", first_batch)

    fact = SalesFactTable(spark, str(tmp_path))
    assert values(fact.read(), "sales_id") == ["kept", "late"]
    assert fact.instalments.applied() == ["week 1", "2024/03 06:00"]


def test_restatement_with_new_master_data_preserves_surrogate_keys(
    spark, tmp_path, monkeypatch
):
    lines = [
        line(sales_id="same"),
        line(sales_id="repriced", ship_to="A"),
        line(sales_id="reassigned", item_id="B"),
        line(sales_id="removed", item_id="FEE"),
    ]
    updated_warehouse = make_warehouse(
        spark,
        customer_reference=[customer(), customer(customer_id="A")],
        product_master=[product(item_id=item) for item in ("P1", "B", "FEE")],
    )
    fact = SalesFactTable(spark, str(tmp_path))
    underpriced_lines = [row | {"fob_post_adj": "19"} for row in lines]
    fact.apply(
        "first", table(spark, "order_lines", underpriced_lines), make_warehouse(spark)
    )
    fact.apply(
        "second",
        table(spark, "order_lines", [line(ship_to="A", item_id="B")]),
        updated_warehouse,
    )
    crash_before_commit(monkeypatch, lambda: fact.restate("late", updated_warehouse))
    for name in ("late", "late", "once more"):
        fact.restate(name, updated_warehouse)

    assert values(
        fact.read(), "sales_id", "customer_key", "product_key", "total_variance"
    ) == [
        ("S1", 2, 2, None),
        ("reassigned", 1, 2, None),
        ("repriced", 2, 1, -10),
        ("same", 1, 1, -10),
    ]
    assert values(
        fact.changes(), "sales_id", "change_type", "variance_change", "restatement"
    ) == [
        ("reassigned", "reassigned", 0, "late"),
        ("removed", "removed", 0, "late"),
        ("repriced", "repriced", -10, "late"),
    ]


def test_customer_upsert_preserves_keys_and_keeps_top_ranked_record(
    any_spark, tmp_path
):
    first_batch = [
        customer(customer_id="B", active_flag="N", batch_id="1"),
        customer(customer_id="D", batch_id="1"),
        customer(customer_id=None),
    ]
    second_batch = [
        customer(customer_id=account, customer_name="Later", batch_id="2")
        for account in ("UNKNOWN", "D", "B", "A", "A")
    ]
    customers = CustomerDimensionTable(any_spark, str(tmp_path))
    customers.upsert(table(any_spark, "customer_reference", first_batch))
    for _ in range(2):
        customers.upsert(table(any_spark, "customer_reference", second_batch))
        stored = customers.read()
        assert values(
            stored, "customer_key", "customer_id", "customer_name", "change_type"
        ) == [
            (-1, "UNKNOWN", "Unknown", "unchanged"),
            (1, "B", "Later", "updated"),
            (2, "D", "Acme 1", "unchanged"),
            (3, "A", "Later", "inserted"),
            (4, "UNKNOWN", "Later", "inserted"),
        ]


def test_surrogate_keys_start_at_one_after_empty_initial_load(spark, tmp_path):
    customers = CustomerDimensionTable(spark, str(tmp_path))
    customers.upsert(table(spark, "customer_reference", []))
    customers.upsert(table(spark, "customer_reference", [customer()]))
    assert values(customers.read(), "customer_key", "change_type") == [
        (-1, "unchanged"),
        (1, "inserted"),
    ]


def test_exceptions_are_opened_updated_resolved_and_reopened(spark, tmp_path):
    def make_exception_log(*unknown_accounts):
        lines = [
            line(sales_id=f"S{n}", ship_to=id_)
            for n, id_ in enumerate(unknown_accounts)
        ]
        return make_warehouse(spark, order_lines=lines).exc_master

    def read_state():
        stored = history.read().selectExpr("*", "right(exception_id, 1) AS account")
        return values(
            stored, "account", "first_run", "resolution_status", "occurrences"
        )

    history = ExceptionHistory(spark, str(tmp_path))
    history.merge(1, make_exception_log("X", "X", "Y"))
    second_log = make_exception_log("Y", "Y", "Y", "Z")
    for _ in range(2):
        history.merge(2, second_log)
        assert read_state() == [
            ("X", 1, "RESOLVED", 2),
            ("Y", 1, "OPEN", 3),
            ("Z", 2, "OPEN", 1),
        ]
    history.merge(3, make_exception_log("X"))
    assert read_state() == [
        ("X", 1, "OPEN", 1),
        ("Y", 1, "RESOLVED", 3),
        ("Z", 2, "RESOLVED", 1),
    ]


def test_freight_summary_matches_full_rebuild_after_each_batch(
    spark, messy_dir, tmp_path
):
    summary = MonthlyFreightTable(spark, str(tmp_path))
    for start, end in zip(BATCH_BOUNDARIES, BATCH_BOUNDARIES[1:], strict=False):

        def read_cumulative(name, end=end):
            return read_input(spark, messy_dir, name).filter(f"batch_id < '{end}'")

        is_new = f"batch_id >= '{start}'"
        loads = read_cumulative("freight_loads").filter(is_new)
        lines = read_cumulative("order_lines").filter(is_new)
        summary.apply(end, loads, lines)
        rebuilt = Warehouse(spark, read_cumulative).calc_freight_summary
        assert_same_table(summary.read(), rebuilt.drop("carrier_key"))


def test_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, tmp_path, monkeypatch
):
    summary = MonthlyFreightTable(spark, str(tmp_path))

    def apply_batch(name, loads, lines):
        loads = table(spark, "freight_loads", loads)
        lines = table(spark, "order_lines", lines)
        return summary.apply(name, loads, lines)

    def list_january_files():
        return sorted(tmp_path.glob("summary/*/calendar_month=1/*.parquet"))

    assert summary.read().isEmpty()
    loads = [
        load(load_id="quiet", ship_date="2024-01-05"),
        load(load_id="billed twice", ship_date="2024-02-05"),
        load(load_id="pickup", ship_date="2024-03-05"),
    ]
    apply_batch("first", loads, [line(load_id="pickup", mode_of_delivery="PUP")])
    assert values(summary.read(), "calendar_month", "margin") == [
        (1, 200),
        (2, 200),
        (3, None),
    ]
    original_files = list_january_files()

    late_batch = (
        [load(load_id="billed twice", ship_date="TBD")],
        [line(load_id="pickup")],
    )
    crash_before_commit(monkeypatch, lambda: apply_batch("late", *late_batch))
    assert apply_batch("late", *late_batch) == [(2024, 2), (2024, 3)]
    assert apply_batch("late", *late_batch) == []
    assert values(summary.read(), "calendar_month", "margin") == [(1, 200), (3, 200)]
    assert list_january_files() == original_files != []
    (february_backup,) = tmp_path.glob("_replaced/summary/*/calendar_month=2/*")
    assert values(spark.read.parquet(str(february_backup)), "margin") == [200]
