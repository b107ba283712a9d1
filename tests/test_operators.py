"""Tests for the generic operators against brute-force reference implementations."""

import random
import re
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import collect_list, count, desc, row_number

from coldlane.operators import intervals
from coldlane.operators.components import connected_components
from coldlane.operators.concurrency import run_concurrently
from coldlane.operators.duplicates import with_duplicate_rank, filter_unique_keys
from coldlane.operators.groups import with_group_totals
from coldlane.operators.joins import (
    lookup,
    union_all,
    semi_join,
    selective_semi_join,
    anti_join,
)
from coldlane.operators.lineage import materialize, materialized
from coldlane.operators.ranking import RankSpec, with_ranks, with_sequence_number
from coldlane.operators.sizing import is_small
from coldlane.sources.filesystem import scratch_scope
from tests.builders import values
from tests.comparison import assert_same_table
from tests.plans import largest_task_share, get_physical_plan


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def executed_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


@pytest.fixture
def crowded(spark_at_scale):
    """Skewed data: a key with 30,000 exact duplicates, 30,000 null-key rows, and regular keys."""
    return spark_at_scale.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id DIV 4) END AS key",
        "IF(id % 3 = 0, 7, nullif(id % 20011, 5)) AS version",
    )


def test_is_small_checks_every_input(spark, spark_at_scale):
    small_df = spark.range(10)
    large_df = spark.range(10**12)
    assert is_small(small_df.join(small_df, "id").join(small_df, "id"))
    assert not is_small(small_df.join(large_df, "id"))
    assert not is_small(spark.createDataFrame([(1,)], "id int"))
    assert not is_small(spark_at_scale.range(1))


def test_lookup_omits_broadcast_hint_for_small_file_with_many_keys(spark, tmp_path):
    keys = pa.table({"id": np.arange(12_000_000)})
    path = tmp_path / "keys.parquet"
    pq.write_table(
        keys, path, use_dictionary=False, column_encoding="DELTA_BINARY_PACKED"
    )
    assert path.stat().st_size < 2**20
    joined = lookup(spark.range(10**9), spark.read.parquet(str(path)), "id")
    assert "broadcast" not in joined._jdf.queryExecution().analyzed().toString()


def test_materialize_uses_checkpoint_dir_and_cleans_up_on_scope_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))

    @materialized
    def duplicate_rows(df):
        return union_all(run_concurrently(session, lambda _: materialize(df), "ab"))

    with scratch_scope():
        stored = duplicate_rows(session.range(2))
        assert all(str(tmp_path) in path for path in stored.inputFiles())
        assert (
            values(stored, "id") == [0, 0, 1, 1] and len(list(tmp_path.iterdir())) == 1
        )
    assert not list(tmp_path.iterdir())


def test_selective_semi_join_filters_before_shuffle(spark_at_scale):
    matched = selective_semi_join(
        spark_at_scale.range(10**5), spark_at_scale.range(-5, 3), "id"
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*BroadcastHashJoin.*LeftSemi",
        get_physical_plan(matched),
    )
    assert values(matched, "id") == [0, 1, 2]


def test_null_safe_matching_is_opt_in(any_spark):
    df = make_df(any_spark, key=["a", "", "b", None])
    lookup_df = make_df(any_spark, key=["a", None], found=[1, 2])
    assert values(lookup(df, lookup_df, "key"), "found") == [None, None, None, 1]
    assert values(lookup(df, lookup_df, "key", match_nulls=True), "found") == [
        None,
        None,
        1,
        2,
    ]
    assert values(semi_join(df, lookup_df, "key"), "key") == ["a"]
    assert values(anti_join(df, lookup_df, "key"), "key") == [None, "", "b"]


@pytest.fixture
def mostly_one_key(spark):
    """Skewed data with 80% of rows on one key, in a session with a 1 KB AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session.range(50_000, numPartitions=8).selectExpr(
        "IF(id % 5 = 0, id, 1) AS key", "id"
    )


def test_skew_join_applies_between_two_aggregations(mostly_one_key):
    totals = mostly_one_key.groupBy("key").count()
    plan = executed_plan(
        lookup(mostly_one_key, totals, "key").groupBy("key").sum("id", "count")
    )
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_skew_join_applies_to_both_consecutive_lookups(mostly_one_key):
    df = materialize(mostly_one_key)
    counts = df.groupBy("key").count()
    sums = df.groupBy("key").sum("id")
    plan = executed_plan(lookup(lookup(df, counts, "key"), sums, "key"))
    assert plan.count("skew=true") == 2


def test_sequence_numbers_follow_code_point_order_with_nulls_last(any_spark):
    ids = [
        "",
        " a",
        "B",
        "a",
        "é",
        "ｚ",
        "😀",
        *(f"C{number}" for number in range(300)),
    ]
    shuffled = [*ids, None]
    random.Random(1).shuffle(shuffled)
    numbered = with_sequence_number(make_df(any_spark, id=shuffled), "key", ["id"])
    assert values(numbered, "key", "id") == list(
        enumerate([*sorted(ids), None], start=1)
    )


def test_ranks_count_strictly_preceding_rows(any_spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice([0, 0, None, rng.randint(-30, 30)]),
        )
        for _ in range(400)
    ]

    def reference_rank(amount, others, sign):
        non_null = [other for other in others if other is not None]
        return 1 + sum(
            amount is None or sign * other < sign * amount for other in non_null
        )

    groups, amounts = zip(*rows, strict=True)
    by_team = {
        group: [amount for team, amount in rows if team == group] for group in groups
    }
    ranked = with_ranks(
        make_df(any_spark, team=groups, amount=amounts),
        in_team=RankSpec(by=["amount"], within=["team"]),
        overall=RankSpec(by=["amount"], descending=True),
    )
    assert Counter(map(tuple, ranked.collect())) == Counter(
        (
            team,
            amount,
            reference_rank(amount, by_team[team], 1),
            reference_rank(amount, amounts, -1),
        )
        for team, amount in rows
    )


def test_duplicate_rank_matches_window_function_on_skewed_keys(crowded):
    key_window = Window.partitionBy("key")
    expected = crowded.select(
        "*",
        row_number()
        .over(key_window.orderBy(desc("version")))
        .cast("long")
        .alias("dedup_rank"),
        count("*").over(key_window).alias("duplicate_count"),
    )
    assert_same_table(
        with_duplicate_rank(crowded, ["key"], [desc("version")]), expected
    )


@pytest.mark.parametrize("key", ["key = 'hot'", "key IS NULL"])
def test_duplicate_rank_spreads_skewed_key_across_tasks(crowded, key):
    ranked = with_duplicate_rank(crowded, ["key"], [])
    assert largest_task_share(ranked.filter(f"{key} AND dedup_rank > 0")) < 0.4


def test_filter_unique_keys_on_skewed_data(crowded):
    counted = crowded.withColumn("copies", count("*").over(Window.partitionBy("key")))
    expected = counted.filter("copies = 1").drop("copies")
    assert_same_table(filter_unique_keys(crowded, ["key"]), expected)


def test_group_totals(any_spark):
    df = make_df(any_spark, key=["a", "a", "b", None, None], amount=[1, 2, 4, 8, 16])
    details = make_df(any_spark, key=["a", "z"], note=["first", "unused"])
    with_totals = with_group_totals(df, ["key"], details, total="sum(amount)")
    assert values(with_totals, "amount", "total", "note") == [
        (1, 3, "first"),
        (2, 3, "first"),
        (4, 4, None),
        (8, 24, None),
        (16, 24, None),
    ]
    assert values(with_group_totals(df, [], total="sum(amount)"), "total") == [31] * 5


def random_ranges(
    rng: random.Random, base_date: date
) -> list[tuple[str, int, date, date]]:
    ranges = []
    for price in range(60):
        start = base_date + timedelta(rng.randint(-150, 150))
        end = start + timedelta(rng.choice([0, 1, 2, 7, 33]))
        ranges.append((rng.choice("ab"), price, start, end))
    return [*ranges, ("a", 60, date.min, base_date), ("c", 61, date.min, date.max)]


def make_range_df(spark, ranges):
    columns = zip(*ranges, strict=True)
    return make_df(
        spark, **dict(zip(["key", "price", "start", "finish"], columns, strict=True))
    )


@pytest.mark.parametrize(
    "around", [date(1970, 1, 1), date(2020, 1, 1), date(2024, 6, 1)], ids=str
)
def test_range_join_and_timeline_lookup_match_brute_force(spark, around):
    ranges = random_ranges(random.Random(around.year), around)
    calendar = [
        date.min,
        date.max,
        *(around + timedelta(days) for days in range(-200, 200)),
    ]
    points = [(key, day) for key in "abcd" for day in calendar]
    prices_by_point = {
        (key, day): [
            price for k, price, start, end in ranges if k == key and start <= day <= end
        ]
        for key, day in points
    }
    days = make_df(
        spark, key=[key for key, _ in points], day=[day for _, day in points]
    )
    ranges = make_range_df(spark, ranges)

    pairs = intervals.join_covering_ranges(
        days, ranges, ["key"], "day", "start", "finish"
    )
    assert values(pairs, "key", "day", "price") == sorted(
        (*point, price) for point, prices in prices_by_point.items() for price in prices
    )

    timeline = intervals.build_min_value_timeline(
        ranges, ["key"], "price", "start", "finish"
    )
    effective_prices = intervals.lookup_in_force(
        days, intervals.index_timeline(timeline), ["key"], "day"
    )
    assert values(effective_prices, "key", "day", "price") == sorted(
        (*point, min(prices, default=None)) for point, prices in prices_by_point.items()
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [
        *((node, node + 1) for node in range(300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        *((rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(150)),
        (5000, 5000),
    ]
    expected: list[set[int]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        to_merge = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*to_merge)
        ]

    a, b = zip(*edges, strict=True)
    actual = connected_components(make_df(spark, a=a, b=b)).groupBy("component")
    actual = dict(actual.agg(collect_list("node")).collect())
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in actual.items())


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, int, ["3", "1", "2"]) == [3, 1, 2]
    with pytest.raises(ValueError, match="three"):
        run_concurrently(spark, int, ["1", "three", *"123456789"])
