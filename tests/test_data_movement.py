"""Tests that plans for large inputs minimize shuffled, broadcast and materialized data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from coldlane import TableStore
from coldlane.incremental.exception_workflow import ExceptionWorkflow, build_worklists
from coldlane.operators import joins
from coldlane.operators.duplicates import (
    with_duplicate_rank,
    with_sparse_duplicate_rank,
)
from coldlane.operators.intervals import build_min_value_timeline
from coldlane.operators.sizing import use_smaller_splits
from coldlane.plans import queries as plans
from coldlane.pricing import dated_rules, matching
from coldlane.quality.audits import find_orphan_keys
from coldlane.sources.csv_exports import read_export, write_export
from coldlane.warehouse import model
from coldlane.warehouse.staging import stage_sales_lines
from tests import builders
from tests.builders import line, table, values
from tests.comparison import assert_same_table
from tests.plans import get_physical_plan


def task_count(df) -> int:
    return df.select(spark_partition_id()).distinct().count()


def test_unique_lines_are_staged_without_shuffle(spark_at_scale):
    lines = [line(sales_id=f"S{number}") for number in (0, *range(100))]
    skewed_df = table(spark_at_scale, "order_lines", lines).repartition(2, "batch_id")
    staged_df = stage_sales_lines(skewed_df)
    assert values(staged_df, "duplicate_count", "dedup_rank") == [(1, 1)] * 99 + [
        (2, 1),
        (2, 2),
    ]
    assert task_count(staged_df.filter("is_clean = 1")) == 1


def test_sparse_duplicate_rank_is_exact_despite_false_positives_and_hot_key(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    key_expr = "CASE WHEN id < 60 THEN id DIV 2 WHEN id < 2000 THEN id END AS key"
    df = spark_at_scale.range(20_000).selectExpr(key_expr, "id")
    order_by = [desc("id")]
    ranked_df = with_sparse_duplicate_rank(df, ["key"], order_by)
    assert_same_table(ranked_df, with_duplicate_rank(df, ["key"], order_by))


def test_large_fact_table_is_partitioned_by_month_without_shuffle(
    spark_at_scale, tmp_path
):
    table_name = "fact_sales_order_line"
    store = TableStore(spark_at_scale, str(tmp_path))
    fact_df = spark_at_scale.range(0, 60, 1, 3).selectExpr(
        "20240305 + id % 2 * 100 AS ship_date_key"
    )
    assert_same_table(store.write(table_name, fact_df), fact_df)
    assert (
        values(store.read(table_name, part=202403), "ship_date_key") == [20240305] * 30
    )
    assert len(list(Path(store.path(table_name)).glob("part=202403/*.parquet"))) == 3


def test_use_smaller_splits_is_reentrant_and_restores_session_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(conf_key, "1g")
    with use_smaller_splits(session), use_smaller_splits(session):
        assert session.conf.get(conf_key) == str(16 * 2**20)
    assert session.conf.get(conf_key) == "1g"
    assert session.conf.get("parquet.block.size", None) is None


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.compression.codec"
    store = TableStore(session, str(tmp_path))
    session.conf.unset(conf_key)
    assert (
        store.write("packed", session.range(3))
        .inputFiles()[0]
        .endswith(".zstd.parquet")
    )
    session.conf.set(conf_key, "snappy")
    assert (
        store.write("chosen", session.range(3))
        .inputFiles()[0]
        .endswith(".snappy.parquet")
    )


def test_gzip_export_round_trips(spark, tmp_path):
    # The product name containing a quote and a newline is synthetic test data.
    lines_df = table(
        spark, "order_lines", [line(), line(product_name='2" beets,\nloose')]
    )
    write_export(
        lines_df, str(tmp_path / "lines.csv"), "order_lines", 1, compression="gzip"
    )
    assert len(list(tmp_path.glob("lines.csv/*.csv.gz"))) >= 2
    assert_same_table(
        read_export(spark, str(tmp_path / "lines.csv"), "order_lines"), lines_df
    )


def test_lines_without_candidate_price_rules_skip_joins(spark_at_scale, monkeypatch):
    join_row_counts = []

    def spy_on_lookup(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return joins.lookup(df, *args, **kwargs)

    monkeypatch.setattr(matching, "lookup", spy_on_lookup)
    lines = [
        line(sales_id=f"S{number}", ship_to=f"C{number}")
        for number in (1, *range(50, 70))
    ]
    sales_df = builders.make_warehouse(
        spark_at_scale, order_lines=lines
    ).described_lines
    rules_df = dated_rules.stage_rules(
        table(spark_at_scale, "dated_contracts", [builders.rule()])
    )
    assert (
        values(matching.match_as_of_ship_date(sales_df, rules_df), "tier_number")
        == [3] + [4] * 20
    )
    assert max(join_row_counts) == 1


def test_only_keys_with_many_intervals_are_split_into_blocks(spark):
    intervals_df = spark.range(103).selectExpr(
        "id >= 3 AS has_many",
        "-id AS price",
        "date_from_unix_date(int(id)) AS start",
        "date_from_unix_date(int(id) + 9) AS finish",
    )

    def build_timeline(df):
        min_price_df = build_min_value_timeline(
            df, ["has_many"], "price", "start", "finish"
        )
        return min_price_df.selectExpr(
            "unix_date(valid_from) AS a", "unix_date(valid_to) AS z", "price"
        )

    expected = [(day, day + 9 * (day in (2, 102)), -day) for day in range(103)]
    assert values(build_timeline(intervals_df), "a", "z", "price") == expected
    assert "_block" in get_physical_plan(build_timeline(intervals_df))
    assert "_block" not in get_physical_plan(
        build_timeline(intervals_df.filter("NOT has_many"))
    )


@pytest.fixture
def shared_columns(monkeypatch):
    """Record the names of all columns that the warehouse materializes for downstream steps."""
    columns, materialize = set(), model.materialize
    monkeypatch.setattr(
        model, "materialize", lambda df: columns.update(df.columns) or materialize(df)
    )
    return columns


def test_reports_materialize_only_required_sales_columns(
    spark, messy_dir, shared_columns
):
    assert plans.export_reports(spark, messy_dir).count() == 7
    assert "contract_fob" in shared_columns
    assert not shared_columns & {
        "contract_price_key",
        "excess_sales_profit",
        "match_tier",
    }


def test_worklists_are_not_reshuffled_after_sorting(spark, tmp_path):
    loads = [
        builders.load(load_id=f"L{n}", load_shipping_cost=f"{2000 - n}")
        for n in range(1, 4)
    ]
    warehouse = builders.make_warehouse(
        spark, freight_loads=loads, order_lines=[line(qty=0)]
    )
    workflow = ExceptionWorkflow(TableStore(spark, str(tmp_path)))
    workflow.merge(1, warehouse.exc_master, table(spark, "exception_decisions", []))
    worklists_df = build_worklists(workflow.read())
    assert "Window" not in get_physical_plan(worklists_df)
    freight_df = worklists_df.filter("recipient = 'FREIGHT_OPERATIONS'")
    assert values(freight_df, "list_position", "exception_id") == [
        (n, f"NFM-L{n}") for n in (1, 2, 3)
    ]


def test_finds_orphan_keys_without_broadcast(spark):
    lines = [line(), *[line(load_id="L8", ship_to="C88")] * 2, line(load_id=None)]
    loads = [builders.load(), *[builders.load(load_id="L9")] * 3]
    orphans_df = find_orphan_keys(
        builders.make_warehouse(spark, order_lines=lines, freight_loads=loads)
    )
    orphans_df = orphans_df.filter("check_name <> 'product_commodity'")
    assert "Broadcast" not in get_physical_plan(orphans_df)
    assert values(orphans_df, "check_name", "orphan_value", "row_count") == [
        ("line_customer", "C88", 2),
        ("line_load", "L8", 2),
        ("load_without_lines", "L9", 3),
    ]


def test_variance_detail_recomputes_derived_columns_after_shuffles(spark_at_scale):
    detail_df = builders.make_warehouse(spark_at_scale).rpt_fob_variance_detail
    scans = [
        node
        for node in get_physical_plan(detail_df).splitlines()
        if "Scan" in node and "cases#" in node
    ]
    assert scans and not any(
        "avg_actual_fob" in scan or "customer_id" in scan for scan in scans
    )
    assert values(detail_df, "customer_id", "avg_actual_fob") == [("C1", 20)]


def test_exception_log_runs_duplicate_detection_once(spark_at_scale, messy_dir):
    warehouse = model.Warehouse.over(spark_at_scale, messy_dir)
    staging_files = set(warehouse.stg_sales_order_line.inputFiles())
    assert (
        len(staging_files) > 1
        and set(warehouse.clean_lines.inputFiles()) == staging_files
    )


def test_lines_for_known_accounts_are_filtered_before_shuffle(spark_at_scale):
    lines = [line(ship_to=account) for account in ("C1", "C88", "C88", "UNKNOWN", None)]
    unmapped_df = builders.make_warehouse(
        spark_at_scale, order_lines=lines
    ).exc_missing_mappings
    unmapped_df = unmapped_df.filter("entity_type = 'CustomerID'")
    assert "LeftAnti" not in get_physical_plan(
        unmapped_df
    ) and "BroadcastHashJoin" in get_physical_plan(unmapped_df)
    assert values(unmapped_df, "entity_id") == ["C88", "C88"]


def test_aggregates_materialize_only_required_sales_columns(
    spark, messy_dir, shared_columns
):
    assert plans.build_calculation_layer(spark, messy_dir).count() == 4
    assert "contract_fob" in shared_columns
    assert not shared_columns & {"line_key", "sales_id", "excess_sales_profit"}
