"""End-to-end tests for warehouse runs: stored tables, failure handling and resuming."""

import logging

import pytest

from coldlane import MasterFiles, Phase, RunFailed, TableStore, WarehouseRun, cli
from coldlane.plans.phases import LAYERS, get_layer_tables
from coldlane.quality import gates
from coldlane.sources.csv_exports import write_export
from coldlane.sources.filesystem import scratch_scope
from coldlane.sources.raw_layer import EXPORTS
from coldlane.sources.store import MissingTableError
from coldlane.sql_specs import SqlSpecs
from coldlane.warehouse.exceptions import RESOLUTION_COLUMNS
from tests import builders
from tests.builders import line, mapping, sheet_price, values, make_warehouse
from tests.comparison import assert_same_table, run_sql

SPECS = SqlSpecs()


class FailingStore(TableStore):
    """Simulates a storage outage after a partial write of calc_freight_summary."""

    def write(self, name, df):
        if name == "calc_freight_summary":
            super().write(name, df.limit(1))
            raise OSError("storage is offline")
        return super().write(name, df)


@pytest.fixture(scope="module")
def resumed(spark_at_scale, messy_dir, tmp_path_factory):
    """Return a run resumed after its first attempt failed in the calculations phase."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    source = MasterFiles(spark_at_scale, messy_dir)
    with pytest.raises(RunFailed) as exc_info:
        WarehouseRun(source, FailingStore(spark_at_scale, root)).run()
    assert exc_info.value.phase is Phase.CALCULATIONS

    run = WarehouseRun(source, TableStore(spark_at_scale, root))
    assert not run.store.has("exc_master")
    run.run(run.unfinished_phases())
    return run


@pytest.mark.parametrize(
    "name", [name for phase in LAYERS for name in get_layer_tables(phase)]
)
def test_stored_table_matches_sql_spec(resumed, messy_dir, name):
    stored_df = resumed.store.read(name).drop(*RESOLUTION_COLUMNS)
    assert_same_table(stored_df, run_sql(SPECS.standalone(name), messy_dir))


def test_stored_reconciliation_matches_sql_spec(resumed, messy_dir):
    expected = run_sql(SPECS.standalone("reconciliation_report"), messy_dir)
    assert_same_table(resumed.store.read("reconciliation"), expected)


@pytest.mark.parametrize("report", get_layer_tables(Phase.REPORTS))
def test_report_export_round_trips(resumed, report):
    reopened_store = TableStore(resumed.store.spark, resumed.store.root)
    assert_same_table(
        reopened_store.read(f"exports/{report}"), resumed.store.read(report)
    )


@pytest.mark.parametrize(
    ("phase", "statement"),
    [
        (Phase.STAGING, "build_staging_layer"),
        (Phase.DIMENSIONS, "build_dimension_layer"),
        (Phase.FACTS, "build_fact_layer"),
        (Phase.CALCULATIONS, "build_calculation_layer"),
    ],
)
def test_layer_quality_gate_matches_sql_spec(resumed, messy_dir, phase, statement):
    assert_same_table(
        resumed.gate(phase), run_sql(SPECS.standalone(statement), messy_dir)
    )


def test_non_empty_reports_pass_quality_gate(resumed):
    assert values(resumed.gate(Phase.REPORTS), "status") == ["PASS"] * 7


def test_stored_exception_log_has_null_resolution_columns(resumed):
    resolutions_df = resumed.store.read("exc_master").select(*RESOLUTION_COLUMNS)
    assert dict(resolutions_df.dtypes) == RESOLUTION_COLUMNS
    assert resolutions_df.dropna(how="all").isEmpty()


def test_run_log_records_both_attempts(resumed):
    assert values(resumed.log.phase_outcomes(), "attempt", "phase", "status") == [
        *((1, phase, "PASS") for phase in range(1, 6)),
        (1, 6, "FAIL"),
        *((2, phase, "PASS") for phase in range(6, 11)),
    ]
    failed_steps_df = resumed.log.read().filter("status = 'FAIL' AND step IS NOT NULL")
    assert values(failed_steps_df, "step", "error") == [
        ("calc_freight_summary", "OSError: storage is offline")
    ]
    assert resumed.unfinished_phases() == []


def test_finished_phases_are_not_rebuilt(resumed):
    def load_ts(name):
        return (
            resumed.store.spark.read.parquet(resumed.store.path(name)).first().loaded_at
        )

    assert (
        load_ts("raw_load_freight")
        == load_ts("fact_load_freight")
        < load_ts("calc_freight_summary")
    )


@pytest.mark.parametrize(
    ("later_entries", "first_unfinished"),
    [
        ([(4, "STARTED")], Phase.DIMENSIONS),
        ([(4, "STARTED"), (4, "PASS")], Phase.FACTS),
        ([(4, "STARTED"), (4, "FAIL"), (8, "STARTED"), (8, "PASS")], Phase.DIMENSIONS),
    ],
    ids=["killed", "repeated alone", "skipped over"],
)
def test_phase_rerun_invalidates_later_phases(
    spark, tmp_path, later_entries, first_unfinished
):
    run = WarehouseRun(MasterFiles(spark, "unused"), TableStore(spark, str(tmp_path)))
    assert run.unfinished_phases() == list(Phase)
    full_run_entries = [
        (phase, status) for phase in Phase for status in ("STARTED", "PASS")
    ]
    for phase, status in full_run_entries + later_entries:
        run.log.append(1, phase, None, status)
    assert run.unfinished_phases()[0] is first_unfinished


def test_warehouse_is_readable_after_scratch_scope_exits(spark):
    warehouse = make_warehouse(spark)
    with scratch_scope():
        assert warehouse.dim_customer.count() == 2
    assert values(warehouse.dim_customer, "customer_key") == [-1, 1]


def test_phase_fails_when_upstream_tables_are_missing(spark, messy_dir, tmp_path):
    run = WarehouseRun(MasterFiles(spark, messy_dir), TableStore(spark, str(tmp_path)))
    with pytest.raises(RunFailed) as exc_info:
        run.run([Phase.FACTS])
    assert isinstance(exc_info.value.__cause__, MissingTableError)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.union(df), "repeated keys"),
        (lambda df: df.withColumn("excess_sales_profit", df.revenue), "excess profit"),
    ],
)
def test_corrupted_fact_table_fails_validation(spark, damage, complaint):
    warehouse = make_warehouse(spark)
    corrupted_df = damage(warehouse.fact_sales_order_line)
    warehouse.attach("fact_sales_order_line", lambda: corrupted_df)
    with pytest.raises(gates.FactValidationError, match=complaint):
        gates.validate_facts(warehouse)


def test_empty_and_unpriced_facts_log_warnings(spark, caplog):
    with caplog.at_level(logging.WARNING):
        gates.validate_facts(make_warehouse(spark, contract_prices=[]))
    assert "fact_contract_price is empty" in caplog.text
    assert "no sales line found a contract" in caplog.text


def test_cli_runs_selected_phases_from_csv_exports(spark, tmp_path):
    exports = {name: [builders.BUILDERS[name]()] for name in EXPORTS} | {
        "order_lines": [line(hq_name="Kroger", fob_post_adj="19.5")],
        "contract_prices": [
            sheet_price(customer_hq="kroger", commodity="Brussel Sprouts")
        ],
        "commodity_mapping": [mapping(commodity_id="Brussels Sprouts")],
    }
    for name, rows in exports.items():
        write_export(
            builders.table(spark, name, rows), f"{tmp_path}/in/{name}.csv", name
        )
    run_args = ["run", "--exports", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    phase_args = [
        f"--phase={phase}" for phase in ("1", "load", "3", "dimensions", "facts")
    ]

    assert cli.main([*run_args, "--phase", "reports"]) == 1
    assert cli.main([*run_args, *phase_args]) == 0
    sql_args = [
        "sql",
        "SELECT * FROM fact_sales_order_line",
        "--warehouse",
        f"{tmp_path}/out",
    ]
    assert cli.main([*sql_args, "--output", f"{tmp_path}/answer"]) == 0
    sales_df = spark.read.parquet(f"{tmp_path}/answer")
    assert values(sales_df, "contract_price_key", "total_variance") == [
        ("Kroger|Brussels Sprouts", -5)
    ]


def test_cli_run_supports_dated_pricing(spark, tmp_path):
    customer_item_rule = builders.rule(
        customer_id="C1", item_id="P1", contract_fob_price="23"
    )
    input_dir = builders.write_inputs(
        tmp_path / "in", dated_contracts=[customer_item_rule]
    )
    run_args = [
        "run",
        "--masters",
        input_dir,
        "--output",
        f"{tmp_path}/out",
        "--dated-pricing",
    ]
    assert cli.main([*run_args, *(f"--phase={phase}" for phase in range(1, 7))]) == 0
    monthly_df = TableStore(spark, f"{tmp_path}/out").read("calc_customer_performance")
    assert values(monthly_df, "total_variance", "combined_margin") == [(-30, 170.0)]


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "rpt_executive_summary" in capsys.readouterr().out
    assert (
        cli.main(["query", "dim_carrier", "--data", builders.write_inputs(tmp_path)])
        == 0
    )
    assert "Swift" in capsys.readouterr().out
