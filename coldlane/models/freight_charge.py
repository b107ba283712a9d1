"""Freight charge estimation for unbilled deliveries.

Freight is billed as the carrier's cost times a markup. The model fits a baseline log markup plus
additive carrier and warehouse effects. The fit is robust to outliers: a bill is downweighted the
further it lies outside its carrier's typical range.
"""

from datetime import date

from pyspark.sql import DataFrame

from coldlane.functions.columns import columns_except, named_columns
from coldlane.functions.dates import date_literal
from coldlane.operators.joins import lookup
from coldlane.operators.lineage import materialize, materialize_if_large

_FACTORS = ("carrier_id", "warehouse")
# Shrinkage prior: a carrier or warehouse with this many loads gets half of its observed effect.
_PRIOR_LOADS = 3
# Markups within this many interquartile ranges of the carrier's median get full weight.
_USUAL_RANGES = 3


def estimate_charges(staged_loads: DataFrame, test_from: date) -> DataFrame:
    """Estimate the charge for every valid delivered load.

    Billed loads dated before ``test_from`` are the training set; the rest are the test set.
    """
    row_role = f"""CASE
        WHEN coalesce(charged, 0) = 0 THEN 'unbilled'
        WHEN load_date < {date_literal(test_from)} THEN 'train'
        ELSE 'test'
    END"""
    loads = materialize_if_large(
        staged_loads.filter("delivery_mode = 'DLV' AND duplicate_key = 0")
        .dropna(subset=["load_date", "cost", "pallets"])
        .select(
            "load_id", *named_columns(row_role=row_role), "charged", "cost", *_FACTORS
        )
    )
    lanes = materialize(_summarize_lanes(loads.filter("row_role = 'train'")))
    global_means = lanes.agg(
        *named_columns(
            usual="struct(double(sum(log_markups)) / nullif(sum(costed_loads), 0) AS log_markup,"
            " double(sum(charges)) / sum(billed_loads) AS charge)"
        )
    ).scalar()
    baseline_markup = named_columns(log_markup="usual.log_markup")
    loads = loads.withColumn("usual", global_means).select("*", *baseline_markup)
    lanes = lanes.withColumn("usual", global_means).select("*", *baseline_markup)

    # Fit each factor to the residuals of the previous factors.
    residual_sum = "sum(CAST(log_markups - costed_loads * log_markup AS decimal(28,9)))"
    for factor in _FACTORS:
        effects = lanes.groupBy(factor).agg(
            *named_columns(
                effect=f"double({residual_sum}) / (sum(costed_loads) + {_PRIOR_LOADS})"
            )
        )
        loads = _add_effect(loads, effects, factor)
        lanes = _add_effect(lanes, effects, factor)

    estimate = "coalesce(IF(cost > 0, cost * exp(log_markup), NULL), usual.charge)"
    return loads.select(
        "load_id",
        "row_role",
        "charged",
        "cost",
        *named_columns(estimated_charge=estimate),
    )


def _summarize_lanes(train_df: DataFrame) -> DataFrame:
    """Aggregate training statistics by carrier and warehouse. Decimal sums ensure determinism."""
    markups = train_df.select(
        "*", *named_columns(markup="IF(cost > 0, ln(charged) - ln(cost), NULL)")
    )
    # Rounding limits the distinct markups, so no carrier's percentile can exhaust task memory.
    quartiles = markups.groupBy("carrier_id").agg(
        *named_columns(quartiles="percentile(round(markup, 3), array(0.25, 0.5, 0.75))")
    )
    threshold = f"({_USUAL_RANGES} * (quartiles[2] - quartiles[0] + 0.001))"
    weight = f"pow({threshold} / greatest(abs(markup - quartiles[1]), {threshold}), 2)"
    joined_df = lookup(markups, quartiles, "carrier_id", match_nulls=True)
    return joined_df.groupBy(*_FACTORS).agg(
        *named_columns(
            billed_loads="count(*)",
            charges="sum(charged)",
            costed_loads=f"sum(IF(cost > 0, CAST({weight} AS decimal(18,9)), 0))",
            log_markups=f"sum(IF(cost > 0, CAST({weight} * markup AS decimal(18,9)), 0))",
        )
    )


def _add_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    adjusted_markup = named_columns(log_markup="log_markup + coalesce(effect, 0)")
    return lookup(df, effects, factor).select(
        *columns_except(df, "log_markup"), *adjusted_markup
    )
