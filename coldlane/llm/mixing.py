"""Mix data sources to target weights under a token budget.

Each source's target is filled with full epochs first. The remainder is a weighted sample without
replacement (Efraimidis and Spirakis, IPL 2006): documents get exponentially distributed keys divided
by their quality, and are selected in key order while their cumulative size stays within the budget.

Only keys and sizes are sorted, using range partitioning to spread a skewed source over many tasks.
This yields one cutoff key per source, which is applied without shuffling the documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from coldlane.functions.columns import named_columns
from coldlane.llm.columns import let, with_lookup_fields, split_words
from coldlane.operators.joins import lookup
from coldlane.operators.lineage import materialize, materialized
from coldlane.operators.ranking import with_sequence_number, with_preceding_weight


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include, based on ``size`` and ``quality``.

    ``docs`` must have ``doc_id`` and ``source``, and ``weights`` a ``weight`` per ``source``.
    ``budget`` defaults to the corpus size and is allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Sampling
    is deterministic, and each source's total is within half a document of its target.

    Adds ``size``, ``source_size``, ``target`` (per source), ``copies`` and ``taken`` (copies times
    size). Null sources are grouped as one source, and a source without a positive weight gets no
    budget. Documents with a null or zero size, such as empty texts, are never selected, and long
    documents are never truncated. Documents without a positive quality are sampled last. Duplicate
    rows share a key and are sampled together as one document. Empty input returns an empty DataFrame.
    """
    size = greatest(size.cast("long"), lit(0))

    def compute_sampling_key(doc_size: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", doc_size), 11)
        return -log((hash_bits + 1) / 2**53) / greatest(
            nanvl(quality, lit(0.0)), lit(1e-100)
        )

    def build_result(doc_size: Column, plan: Column) -> Column:
        extra_copy = when(
            compute_sampling_key(doc_size) <= plan["cutoff"], 1
        ).otherwise(0)
        return let(
            when(doc_size > 0, plan["epochs"] + extra_copy).otherwise(0),
            lambda copies: struct(
                *named_columns(
                    size=doc_size,
                    source_size=plan["source_size"],
                    target=plan["target"],
                ),
                *named_columns(copies=copies, taken=copies * doc_size),
            ),
        )

    sampling_fields = let(
        size,
        lambda doc_size: struct(
            "source", *named_columns(size=doc_size, key=compute_sampling_key(doc_size))
        ),
    )
    plans = _plan_source_sampling(
        docs.select(inline(array(sampling_fields))), weights, budget, max_epochs
    )
    return with_lookup_fields(
        docs,
        col("source"),
        plans,
        lambda plan: let(size, lambda doc_size: build_result(doc_size, plan)),
    )


def repeat_by_epoch(mixed_docs: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered from 1 in an ``epoch`` column."""
    return mixed_docs.filter("copies > 0").withColumn(
        "epoch", expr("explode(sequence(1, copies))")
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources in code point order, nulls last."""
    sources = with_sequence_number(
        docs.select("source").distinct(), "number", ["source"]
    )
    weight = lit([float(value) for value in weight_cycle])[
        (col("number") - 1) % len(weight_cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def word_count(text: Column) -> Column:
    """Count words, as a document size for corpora that have not been tokenized."""
    return F.size(split_words(text))


def prose_quality_score(text: Column) -> Column:
    """Compute a heuristic quality score for corpora that have none.

    Plain prose scores 1, and text with 1% markup characters or exclamation marks scores 0.5.
    """
    symbol_count = regexp_count(text, lit("[#*$%&|<>!]"))
    return 1 / (1 + 100.0 * symbol_count / greatest(octet_length(text), lit(1)))


@materialized
def _plan_source_sampling(
    draws: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, full epoch count and cutoff key for the partial epoch."""
    draws = materialize(
        draws.groupBy("source", "key").agg(*named_columns(size="sum(size)"))
    )
    source_sizes = draws.groupBy("source").agg(*named_columns(source_size="sum(size)"))
    epoch_cols = named_columns(
        epochs="coalesce(floor(try_divide(target, source_size)), 0)"
    )
    plans = materialize(
        _allocate_budget(source_sizes, weights, budget, max_epochs).select(
            "*", *epoch_cols
        )
    )

    running_totals = with_preceding_weight(
        draws, "earlier", "size", [col("key")], within=["source"]
    )
    cutoffs = (
        lookup(running_totals, plans, "source", "inner", match_nulls=True)
        .filter("earlier + size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(*named_columns(cutoff="max(key)"))
    )
    return lookup(plans, cutoffs, "source", match_nulls=True)


def _allocate_budget(
    source_sizes: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources (water-filling).

    Each iteration runs one aggregation, regardless of the number of sources, and raises ``level``,
    the target per unit of weight.
    """
    valid_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(*named_columns(weight="double(max(weight))"))
    )
    sources = materialize(
        lookup(source_sizes, valid_weights, "source", match_nulls=True)
    )
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    total_budget = F.sum("source_size") if budget is None else lit(budget)

    level, next_level = -1.0, 0.0
    while next_level is not None and next_level > level:
        level = next_level
        is_capped = cap <= next_level * weight
        remaining_budget = total_budget - F.sum(when(is_capped, cap).otherwise(0))
        (next_level,) = sources.agg(
            remaining_budget / F.sum(when(~is_capped, weight))
        ).first()
    target = least(cap, coalesce(level * weight, lit(0.0)))
    return sources.select("source", "source_size", target.alias("target"))
