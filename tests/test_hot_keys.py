"""Tests for query plans on large inputs and skewed keys."""

import re

import pytest

from coldlane import Warehouse
from coldlane.operators import ranking
from coldlane.operators.lineage import materialize
from coldlane.pricing import dated_rules, queries
from coldlane.pricing.overlaps import count_overlaps, overlapping_rules
from tests.builders import mapping, product, rule, table, values, make_warehouse
from tests.comparison import assert_same_table
from tests.plans import largest_task_share, get_physical_plan


def test_hot_key_in_two_small_tables_is_ranked_across_tasks(spark):
    products = [product(pack_size=str(number)) for number in range(150)]
    tables = {"product_master": products, "commodity_mapping": [mapping()] * 100}
    staged = make_warehouse(spark, **tables).stg_product_master
    assert values(staged, "dedup_rank") == list(range(1, 15_001))
    assert largest_task_share(staged.filter("dedup_rank > 0")) < 0.3


def test_overlap_pairs_for_skewed_scope_are_spread_across_tasks(spark):
    contracts = [
        rule(contract_price_key=f"K{number}", expiration_date=None)
        for number in range(1000)
    ]
    rules = dated_rules.stage_rules(table(spark, "dated_contracts", contracts))
    pairs = overlapping_rules(rules)
    assert pairs.count() == 1000 * 999 // 2
    assert largest_task_share(pairs) < 0.4
    assert values(count_overlaps(rules), "overlapping_rules") == [999] * 1000


@pytest.mark.parametrize(
    "amount",
    ["id DIV 3", "IF(id % 2 = 0, 30001, id)", "IF(id % 2 = 0, NULL, id DIV 4)"],
)
def test_global_rank_uses_single_balanced_shuffle(spark_at_scale, monkeypatch, amount):
    materialized_dfs = []
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    input_df = spark_at_scale.range(0, 60_000, 1, 8).selectExpr(
        "id", f"{amount} AS amount"
    )

    ranked = ranking.with_global_rank(materialize(input_df), "place", ["amount"])
    single_partition_rank = "bigint(rank() OVER (ORDER BY amount NULLS LAST)) AS place"
    assert_same_table(ranked, input_df.selectExpr("*", single_partition_rank))
    (partitioned,) = materialized_dfs
    assert get_physical_plan(partitioned).count("Exchange") == 1
    assert largest_task_share(partitioned) < 0.45


@pytest.mark.parametrize(
    "match", [queries.contract_match_tiered, queries.contract_match_dated]
)
def test_contract_match_uses_single_join_for_all_tiers(
    spark_at_scale, messy_dir, match
):
    assert get_physical_plan(match(spark_at_scale, messy_dir)).count("Join") == 1


def test_zero_variance_rows_bypass_joins_on_variance(spark_at_scale, messy_dir):
    detail = Warehouse.over(spark_at_scale, messy_dir).rpt_fob_variance_detail
    variance_join = re.compile(r"Join \[.*total_variance")
    ranked_plan, zero_variance_plan = get_physical_plan(detail).split(
        "null AS month_place"
    )
    assert variance_join.search(ranked_plan) and "NOT (total_variance" in ranked_plan
    assert not variance_join.search(zero_variance_plan)
