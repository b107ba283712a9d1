"""Tests for CSV exports, the raw layer and the table stores. All file contents are synthetic."""

import csv
import random
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from coldlane import CsvExports, Phase, RunFailed, TableStore, WarehouseRun
from coldlane.sources import filesystem
from coldlane.sources.csv_exports import (
    EXPORT_HEADERS,
    blank_to_null,
    read_export,
    write_export,
)
from coldlane.sources.inputs import SchemaMismatchError, check_input, create_literal_df
from coldlane.sources.keyed_table import KeyedTable
from coldlane.sources.raw_layer import EXPORTS, load_export, load_legacy_export
from coldlane.sources.schemas import build_schema
from coldlane.sources.store import MissingTableError
from coldlane.sources.translations import default_translations
from tests.builders import legacy_line, line, load, mapping, table, values
from tests.comparison import assert_same_table
from tests.plans import get_physical_plan

LOAD_HEADER = EXPORT_HEADERS["freight_loads"]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(4)
    tokens = [
        *"\",\\\n\r\t #;'",
        "\r\n",
        "007",
        "é",
        "😀",
        "null",
        "NULL",
        "\\N",
        "﻿",
        "\0",
    ]
    return ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(count)]


def test_export_round_trips_edge_case_text(spark, tmp_path):
    texts = [None, None, *generate_edge_case_texts(3000), "x" * 100_000]
    pairs = zip(texts, texts[1:], strict=False)
    df = table(
        spark,
        "commodity_mapping",
        [mapping(item_id=a, commodity_id=b) for a, b in pairs],
    )
    write_export(df, f"{tmp_path}/export", "commodity_mapping")
    assert_same_table(
        read_export(spark, f"{tmp_path}/export", "commodity_mapping"), blank_to_null(df)
    )


def test_spreadsheet_export_is_read_by_header_name(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as csv_file:
        csv.writer(csv_file).writerows(
            [
                [
                    "Commodity",
                    "Note",
                    "CustomerProgramStatus",
                    "Contract_FOB",
                    "Customer_HQ",
                ],
                ['Beets, 2"\nbunched', "ignored", "", "-$1,062.75", " 007"],
            ]
        )
    store = TableStore(spark, f"{tmp_path}/store")
    loaded_df = load_export(store, str(path), "contract_prices", batch_id="week 1")
    assert tuple(loaded_df.first()) == (
        *(" 007", 'Beets, 2"\nbunched', Decimal("1062.75")),
        *(None, "CONTRACT_UNIFIED", "week 1"),
    )


def test_missing_column_fails_load(spark, tmp_path):
    (tmp_path / "loads.csv").write_text(LOAD_HEADER.replace("warehouse,", "") + "\n")
    with pytest.raises(SchemaMismatchError, match="warehouse"):
        read_export(spark, str(tmp_path), "freight_loads")


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (
            [f"{LOAD_HEADER}\nL1,,,,,,a dozen,B1\n"],
            "load_pallets is not a number.*a dozen",
        ),
        ([f"{LOAD_HEADER}\nL1,,,,,,1e400,B1\n"], "load_pallets is not a number"),
        ([f"{LOAD_HEADER}\nL1,cut off\n"], "MALFORMED"),
        (
            [f"{LOAD_HEADER}\n,,,,,,,\n", "a,b,c,d,e,f,g,h\n,,,,,,,\n"],
            "header does not conform",
        ),
    ],
)
def test_malformed_export_fails_load(spark, tmp_path, files, complaint):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for index, text in enumerate(files):
        (export_dir / f"{index}.csv").write_text(text)
    store = TableStore(spark, f"{tmp_path}/store")
    with pytest.raises(Exception, match=complaint):
        load_export(store, str(export_dir), "freight_loads")
    assert not store.has("raw_load_freight")


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        ("S1,,C1,,,P1,,abc,20,20,,,,B1", "qty is not a number"),
        (",L1,C1,,,P1,,5,20,cheap,,,,B1", "price is not a number"),
        ("S1,L1,C1,,,P1,,abc,20,20,,,,B1", "qty is not a number"),
    ],
)
def test_invalid_number_fails_reload_even_on_rejected_line(
    any_spark, tmp_path, row, complaint
):
    for name in EXPORTS:
        (tmp_path / f"{name}.csv").write_text(f"{EXPORT_HEADERS[name]}\n")
    export_path = tmp_path / "order_lines.csv"
    export_path.write_text(f"{export_path.read_text()}good,L1,C1,,,P1,,5,20,20,,,,B1\n")
    store = TableStore(any_spark, f"{tmp_path}/store")
    load_export(store, str(export_path), "order_lines")

    export_path.write_text(f"{export_path.read_text()}{row}\n")
    with pytest.raises(Exception, match=complaint):
        load_export(store, str(export_path), "order_lines")
    with pytest.raises(RunFailed) as exc_info:
        WarehouseRun(CsvExports(any_spark, str(tmp_path)), store).run(
            [Phase.CREATE, Phase.LOAD]
        )
    assert complaint in str(exc_info.value.__cause__)
    assert values(store.read("raw_sales_order_line"), "sales_id") == ["good"]


def test_reloading_order_lines_is_idempotent(spark, tmp_path):
    invalid_lines = [line(load_id=""), line(sales_id=None)]
    lines = [line(), line(), line(fob_post_adj="#N/A", price=7), *invalid_lines]
    write_export(
        table(spark, "order_lines", lines), f"{tmp_path}/export", "order_lines"
    )
    store = TableStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        loaded_df = load_export(store, f"{tmp_path}/export", "order_lines")
        assert values(loaded_df, "fob_post_adj") == [7, 20, 20]


def test_legacy_export_loads_lines_and_customers(spark, tmp_path):
    lines = [
        legacy_line(),
        legacy_line(check_out=45000.6),
        legacy_line(ship_to="", check_out=None),
    ]
    name = "legacy_order_lines"
    write_export(table(spark, name, lines), f"{tmp_path}/export", name)
    store = TableStore(spark, f"{tmp_path}/store")
    loaded_df = load_legacy_export(store, f"{tmp_path}/export")
    assert values(loaded_df, "ship_date") == [
        None,
        date(2023, 3, 15),
        date(2023, 3, 16),
    ]
    customers_df = store.read("raw_legacy_customer")
    assert values(customers_df, "ship_to", "customer_name") == [("C1", "Acme 1")]


def test_input_is_validated_against_declared_schema(spark, tmp_path):
    loads_df = table(spark, "freight_loads", [load()]).drop("warehouse")
    loads_df = loads_df.withColumn("load_pallets", loads_df.load_pallets.cast("double"))
    loads_df.write.parquet(f"{tmp_path}/freight_loads.parquet")
    with pytest.raises(
        SchemaMismatchError, match="warehouse .* missing; load_pallets .* double"
    ):
        check_input(spark, str(tmp_path), "freight_loads")


def test_default_translation_keys_are_unique_and_normalized(spark):
    source_texts = values(default_translations(spark), "source_text")
    assert len(set(source_texts)) == len(source_texts) == 55
    assert all(text == text.strip().upper() for text in source_texts)


def test_stored_files_record_run_time_in_loaded_at(spark, tmp_path):
    run_time = datetime(2025, 3, 3, 6, tzinfo=UTC)
    store = TableStore(spark, str(tmp_path), run_time)
    assert store.write("numbers", spark.range(1)).columns == ["id"]
    assert TableStore(spark, str(tmp_path)).read("numbers").columns == ["id"]
    loaded_at_df = spark.read.parquet(store.path("numbers")).selectExpr(
        "unix_seconds(loaded_at)"
    )
    assert loaded_at_df.first()[0] == run_time.timestamp()


def test_store_refuses_to_overwrite_unmanaged_data(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/numbers")
    with pytest.raises(FileExistsError, match="holds other data"):
        TableStore(spark, str(tmp_path)).write("numbers", spark.range(1))
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 3


def test_overwriting_table_from_itself_retains_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    original_df = store.write("numbers", spark.range(2))
    assert values(
        store.write("numbers", original_df.selectExpr("id + 5 AS id")), "id"
    ) == [5, 6]
    (backup_path,) = tmp_path.glob("_replaced/numbers/*")
    assert values(spark.read.parquet(str(backup_path)), "id") == [0, 1]
    assert store.register_views() == ["numbers"]


def test_reading_fact_by_month_prunes_partitions(spark, tmp_path):
    name = "fact_sales_order_line"
    store = TableStore(spark, str(tmp_path))
    dates_df = spark.sql(
        "VALUES 20240305, 20240331, 20240401, 15000301 AS days(ship_date_key)"
    )
    assert_same_table(store.write(name, dates_df), dates_df)
    march_df = store.read(name, part=202403)
    assert values(march_df, "ship_date_key") == [20240305, 20240331]
    assert re.search(r"PartitionFilters: [^]]*= 202403", get_physical_plan(march_df))

    store.write(name, dates_df.limit(0))
    assert_same_table(TableStore(spark, str(tmp_path)).read(name), dates_df.limit(0))


def test_table_without_success_marker_is_treated_as_missing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("numbers", spark.range(3))
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    with pytest.raises(MissingTableError):
        store.read("numbers")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        filesystem.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "rows"
        )


def test_keyed_table_matches_dict_across_replays_and_snapshots(spark, tmp_path):
    rng = random.Random(5)
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=4)
    expected = {}
    for revision in range(1, 7):
        keys = rng.sample([None, "", *"abcde"], 5)
        upserts, deletes = {key: str(revision) for key in keys[:3]}, keys[3:]
        new_keys = [key for key in "abcde" if key not in expected and key not in keys]
        inserts = dict.fromkeys(new_keys, "inserted")
        for _ in range(2 if revision == 4 else 1):
            keyed_table.commit(
                revision,
                inserts=create_literal_df(
                    spark, inserts.items(), build_schema("key value")
                ),
                upserts=create_literal_df(
                    spark, upserts.items(), build_schema("key value")
                ),
                deletes=create_literal_df(spark, zip(deletes), build_schema("key")),
            )
        retained = {key: value for key, value in expected.items() if key not in deletes}
        expected = retained | inserts | upserts
        stored_rows = keyed_table.read().collect()
        assert len(stored_rows) == len(expected) and dict(stored_rows) == expected


def test_revision_without_success_marker_is_ignored(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(MissingTableError):
        keyed_table.read()
    keyed_table.commit(1, inserts=spark.range(1))
    keyed_table.commit(2, upserts=spark.range(5))
    (tmp_path / "revisions" / "revision=2" / "_SUCCESS").unlink()
    assert (keyed_table.last_revision(), values(keyed_table.read(), "id")) == (1, [0])


def test_failed_replay_preserves_committed_revision(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.commit(1, inserts=spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        keyed_table.commit(
            1, inserts=spark.range(3).filter("assert_true(id < 2, 'disk full') IS NULL")
        )
    assert values(keyed_table.read(), "id") == [0, 1]
    assert not list(tmp_path.glob("_draft-*"))

    keyed_table.commit(1, inserts=spark.range(3))
    (backup_path,) = tmp_path.glob("_replaced/revisions/revision=1/*")
    assert values(keyed_table.read(), "id") == [0, 1, 2]
    assert values(spark.read.parquet(str(backup_path)), "id") == [0, 1]
