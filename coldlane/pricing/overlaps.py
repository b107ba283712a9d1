"""Detect price rules with overlapping date ranges."""

from pyspark.sql import DataFrame

from coldlane.functions.columns import named_columns
from coldlane.operators.intervals import join_covering_ranges
from coldlane.operators.joins import lookup
from coldlane.operators.lineage import materialize_if_large
from coldlane.pricing.dated_rules import SCOPE_COLUMNS


def overlapping_rules(staged_rules: DataFrame) -> DataFrame:
    """Return each pair of clean rules with identical scopes and overlapping date ranges.

    Two ranges overlap if and only if one contains the other's start date. Joining on start dates
    produces only those pairs, so non-overlapping renewals of a scope add no candidate pairs.
    """
    rule_struct = "struct(effective_date, contract_price_key AS key, expiration_date, contract_fob)"
    rules = materialize_if_large(
        staged_rules.filter("is_clean = 1").select(
            "scope_tier",
            *named_columns(
                scope=f"struct({', '.join(SCOPE_COLUMNS)})", rule=rule_struct
            ),
        )
    )
    pairs = join_covering_ranges(
        rules.select("scope", *named_columns(later="rule")),
        rules.select("scope", "scope_tier", *named_columns(earlier="rule")),
        on=["scope"],
        day="later.effective_date",
        first="earlier.effective_date",
        last="earlier.expiration_date",
    )
    # Rules with the same start date match in both directions; struct ordering deduplicates the pair.
    pairs = pairs.filter("earlier < later")
    overlap_end = "least(earlier.expiration_date, later.expiration_date)"
    price_diff = "later.contract_fob - earlier.contract_fob"
    return pairs.select(
        *named_columns(
            key_a="least(earlier.key, later.key)",
            key_b="greatest(earlier.key, later.key)",
        ),
        "scope_tier",
        *named_columns(
            overlap_start="later.effective_date",
            overlap_end=overlap_end,
            overlap_days=f"datediff({overlap_end}, later.effective_date) + 1",
            price_gap=f"IF(earlier.key < later.key, {price_diff}, -({price_diff}))",
        ),
    )


def count_overlaps(staged_rules: DataFrame) -> DataFrame:
    """Count the other rules that each clean rule overlaps, without generating pairs.

    Within a scope, count the rules that start on or before the rule's expiration date and subtract
    those that end before its effective date. The running totals have one row per scope and date,
    so each window partition is bounded by the number of calendar days.
    """
    date_columns = ["effective_date", "expiration_date"]
    rules = materialize_if_large(
        staged_rules.filter("is_clean = 1").select(
            "contract_price_key",
            "scope_tier",
            *date_columns,
            *named_columns(scope=f"struct({', '.join(SCOPE_COLUMNS)})"),
        )
    )
    endpoints_expr = "stack(2, effective_date, 1, expiration_date, 0) AS (day, begins)"
    running_window = "OVER (PARTITION BY scope ORDER BY day)"
    running_counts = materialize_if_large(
        rules.selectExpr("scope", endpoints_expr)
        .groupBy("scope", "day")
        .agg(*named_columns(begin="sum(begins)", end="sum(1 - begins)"))
        .select(
            "*",
            *named_columns(
                begun=f"sum(begin) {running_window}",
                ended=f"sum(end) {running_window} - end",
            ),
        )
    )
    for date_column, count_column in zip(date_columns, ("ended", "begun"), strict=True):
        rules = lookup(
            rules,
            running_counts.selectExpr("scope", f"day AS {date_column}", count_column),
            ["scope", date_column],
        )
    overlap_columns = named_columns(overlapping_rules="begun - ended - 1")
    return rules.select(
        "contract_price_key", "scope_tier", *date_columns, *overlap_columns
    )
