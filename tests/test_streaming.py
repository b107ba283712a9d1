"""Tests for the streaming jobs, including restarts between input batches."""

import os
import time
from datetime import date

import pytest

from coldlane import cli
from coldlane.sources.csv_exports import EXPORT_HEADERS
from coldlane.streaming import monitors
from coldlane.streaming.arrivals import stream_input
from coldlane.streaming.ingest import LineIngest
from tests.builders import line, load, table, values, make_warehouse


class Inbox:
    """Manages the landing directories and output root for a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.root = f"{folder}/job"
        for name in ("order_lines", "freight_loads"):
            (folder / name).mkdir()

    def deliver(self, name, *rows):
        table(self.spark, name, rows).write.mode("append").parquet(
            f"{self.folder}/{name}"
        )

    def stream(self, name, **options):
        return stream_input(self.spark, f"{self.folder}/{name}", name, **options)

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash after writing its micro-batch."""
        commits_dir = self.folder / "job" / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink()


@pytest.fixture
def inbox(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Inbox(session, tmp_path)


def process_available(job):
    job.catch_up()
    return job


def test_ingest_counts_each_row_exactly_once_after_replay(inbox):
    inbox.deliver("order_lines", line(batch_id="1"), line(batch_id="1"))
    process_available(LineIngest(inbox.stream("order_lines"), inbox.root))
    inbox.forget_last_commit()
    inbox.deliver(
        "order_lines", line(batch_id="1", load_id=""), line(batch_id="2", sales_id=None)
    )
    ingest = process_available(LineIngest(inbox.stream("order_lines"), inbox.root))

    audit_df = ingest.receipts()
    assert values(audit_df, *audit_df.columns) == [
        ("1", 3, 2, 1, 20),
        ("2", 1, 0, 1, None),
    ]
    assert (ingest.raw_lines().count(), ingest.rejects().count()) == (2, 2)


def test_cli_ingests_csv_files_regardless_of_file_age(inbox):
    follow_args = [
        "follow",
        "line_ingest",
        "--format=csv",
        f"--arrivals={inbox.folder}",
    ]
    for sales_id, age_in_days in (("001", 0), ("002", 90)):
        path = inbox.folder / "order_lines" / f"{sales_id}.csv"
        path.write_text(
            f'{EXPORT_HEADERS["order_lines"]}\n{sales_id},L1,,,,,,5,,,,,"a\nb",B1\n'
        )
        os.utime(path, (time.time() - age_in_days * 86_400,) * 2)
        assert cli.main([*follow_args, f"--output={inbox.root}"]) == 0
    ingest = LineIngest(inbox.stream("order_lines", file_format="csv"), inbox.root)
    assert values(ingest.raw_lines(), "sales_id", "qty") == [("001", 5), ("002", 5)]


def test_late_row_updates_daily_sales_after_far_future_row(inbox):
    def make_job():
        return monitors.daily_sales(
            inbox.stream("order_lines", max_batch_bytes=1), inbox.root
        )

    assert process_available(make_job()).read().isEmpty()
    inbox.deliver("order_lines", line(), line(check_out="3/5/2099 7:03"))
    process_available(make_job())
    inbox.forget_last_commit()
    inbox.deliver("order_lines", line(qty=5), line(qty=0))
    assert values(
        process_available(make_job()).read(), "ship_date", "line_count", "revenue"
    ) == [
        (date(2024, 3, 5), 2, 300),
        (date(2099, 3, 5), 1, 200),
    ]


def test_duplicates_are_detected_across_restarts(inbox):
    batches = [
        [line(batch_id="2", qty=None), line(load_id=None), line(sales_id="once")],
        [line(batch_id="1", qty=4), line(load_id=None), line(batch_id="3")],
    ]
    for lines in batches:
        inbox.deliver("order_lines", *lines)
        job = process_available(
            monitors.duplicate_lines(inbox.stream("order_lines"), inbox.root)
        )
    assert values(job.read(), "load_id", "duplicate_count", "min_qty") == [
        (None, 2, 10),
        ("L1", 3, 4),
    ]
    assert values(job.read().filter("load_id = 'L1'"), "first_batch", "last_batch") == [
        ("1", "3")
    ]


def test_variance_alerts_keep_one_row_per_key_with_worst_variance(inbox):
    warehouse = make_warehouse(inbox.spark)
    job = monitors.variance_alerts(inbox.stream("order_lines"), warehouse, inbox.root)
    batches = [
        [line(fob_post_adj="19"), line(sales_id="fair")],
        [line(fob_post_adj="5"), line(fob_post_adj="1", check_out="pending")],
    ]
    queries = job.start(every="100 milliseconds")
    try:
        for lines in batches:
            inbox.deliver("order_lines", *lines)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(
        job.read(), "sales_id", "alerting_rows", "worst_variance", "impact_band"
    ) == [("S1", 2, -150, "Medium")]


def test_freight_status_updates_from_either_stream(inbox):
    steps = [
        ("order_lines", line(mode_of_delivery="PUP"), []),
        (
            "freight_loads",
            load(load_shipping_charged="0"),
            [(1, 1, "Valid Zero (FOB)")],
        ),
        ("order_lines", line(), [(1, 2, "Missing Freight (DLV)")]),
        ("freight_loads", load(), [(2, 2, "Freight Charged (DLV)")]),
    ]
    for name, row, expected in steps:
        inbox.deliver(name, row)
        streams = inbox.stream("freight_loads"), inbox.stream("order_lines")
        job = process_available(monitors.freight_status(*streams, inbox.root))
        assert (
            values(job.read(), "load_rows", "line_rows", "freight_status") == expected
        )


def test_job_uses_rocksdb_state_store_despite_session_default(inbox):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    inbox.deliver("order_lines", line())
    process_available(monitors.duplicate_lines(inbox.stream("order_lines"), inbox.root))
    assert list(inbox.folder.glob("job/**/state/**/*.changelog"))
    assert "HDFSBacked" in inbox.spark.conf.get(provider_key)
