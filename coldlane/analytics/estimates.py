"""Approximate aggregates that use fixed-size sketches to avoid shuffling every distinct value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coldlane.functions.columns import named_columns
from coldlane.functions.dates import in_calendar
from coldlane.operators.joins import lookup
from coldlane.operators.lineage import materialize

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_DISTINCT_COUNT_COLUMNS = {
    "approx_ship_tos": "customer_id",
    "approx_orders": "sales_id",
    "approx_loads": "load_id",
}
_QUANTILES = {"p10_fob": 0.1, "p50_fob": 0.5, "p90_fob": 0.9}


def estimate_monthly_distinct_counts(typed_lines: DataFrame) -> DataFrame:
    """Estimate distinct ship-tos, orders and loads per month, plus an ``ALL`` grand total row.

    The grand total merges the monthly HyperLogLog sketches, so the lines are scanned once. IDs are
    hashed first because the sketches ignore empty strings.
    """
    sketch_aggs = {
        name: f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_HLL_LG_CONFIG_K})"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    monthly_sketches = (
        typed_lines.filter(in_calendar("ship_date"))
        .groupBy(*named_columns(month="trunc(ship_date, 'MONTH')"))
        .agg(*named_columns(line_count="count(*)", **sketch_aggs))
    )
    merge_aggs = named_columns(
        line_count="coalesce(sum(line_count), 0)",
        **{
            name: f"coalesce(hll_sketch_estimate(hll_union_agg({name})), 0)"
            for name in _DISTINCT_COUNT_COLUMNS
        },
    )
    monthly_counts = monthly_sketches.groupBy(
        *named_columns(period_label="date_format(month, 'yyyy-MM')")
    ).agg(*merge_aggs)
    return monthly_counts.unionByName(
        monthly_sketches.agg(*named_columns(period_label="'ALL'"), *merge_aggs)
    )


def estimate_price_quantiles(lines: DataFrame) -> DataFrame:
    """Return the min, max and approximate p10, p50 and p90 realized price per commodity and year.

    The sketch stores doubles, and up to a hundred 18-digit prices can map to the same double. A
    second pass counts the exact prices matching each estimate and selects the one at the
    quantile's rank.
    """
    group_keys = ["commodity_id", "calendar_year"]
    prices = materialize(
        lines.filter("commodity_id IS NOT NULL")
        .filter(in_calendar("ship_date"))
        .select(
            "commodity_id",
            *named_columns(calendar_year="year(ship_date)"),
            "actual_fob",
        )
    )
    probabilities = f"array({', '.join(map(str, _QUANTILES.values()))})"
    price_aggs = named_columns(
        line_count="count(*)",
        min_fob="min(actual_fob)",
        max_fob="max(actual_fob)",
        estimates=f"percentile_approx(double(actual_fob), {probabilities}, {_QUANTILE_ACCURACY})",
    )
    summary_columns = [*group_keys, "line_count", "min_fob", "max_fob"]
    # All prices below an estimate are aggregated into one row with a null price, which sorts first.
    cumulative_count = f"sum(count) OVER (PARTITION BY {', '.join(group_keys)}, position ORDER BY price)"
    candidates = (
        lookup(
            prices,
            materialize(prices.groupBy(*group_keys).agg(*price_aggs)),
            group_keys,
            "inner",
        )
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .filter("double(actual_fob) <= estimate")
        .withColumn(
            "price", expr("IF(double(actual_fob) = estimate, actual_fob, NULL)")
        )
        .groupBy(*summary_columns, "position", "price")
        .count()
        .select(
            "*",
            *named_columns(
                reaches=f"{cumulative_count} >= {probabilities}[position] * line_count"
            ),
        )
    )
    quantile_aggs = {
        name: f"coalesce(min(IF(position = {position} AND reaches, price, NULL)),"
        f" max(IF(position = {position}, price, NULL)))"
        for position, name in enumerate(_QUANTILES)
    }
    quantiles = candidates.groupBy(*summary_columns).agg(
        *named_columns(**quantile_aggs)
    )
    return quantiles.select(
        *group_keys, "line_count", "min_fob", *quantile_aggs, "max_fob"
    )
