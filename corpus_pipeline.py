"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All but
the last preserve the input columns, regardless of their names. Every stage processes texts
without truncation and returns an empty DataFrame for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from coldlane.llm.columns import has_word, text_or_empty
from coldlane.llm.decontamination import remove_benchmark_passages
from coldlane.llm.language import identify_language, train_language_model
from coldlane.llm.line_dedup import drop_boilerplate_lines
from coldlane.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_quality_score,
    repeat_by_epoch,
    word_count,
)
from coldlane.llm.near_dedup import drop_near_duplicates
from coldlane.llm.queries import SOURCE_WEIGHTS, read_documents, read_table
from coldlane.operators.lineage import materialized

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is identified by a model trained on the labelled rows.

    Texts that are null or have no letters are dropped. A null ``lang`` only excludes a row from
    training; if no row is labelled, all are dropped. Duplicate rows are kept or dropped together.
    """
    predictions = identify_language(
        _pack_row_with_inputs(docs, "text"), train_language_model(docs)
    )
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source, and drop documents left with no words.

    ``n_chars`` is updated when the text changes. Null sources form one group, duplicate rows count
    as separate pages, and null or empty texts pass through unchanged.
    """
    cleaned = drop_boilerplate_lines(
        _pack_row_with_inputs(docs, "source", "text"), "source"
    )
    is_unchanged = col("n_dropped") == 0
    text = col("kept_text")
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(is_unchanged, col("row")).otherwise(row)
    return cleaned.filter(is_unchanged | has_word(text)).select(inline(array(row)))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each near-duplicate cluster.

    Duplicate rows are reduced to one. A text that is null or has no words forms its own cluster.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, since they may also contain its answer.

    Null or empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    annotated = remove_benchmark_passages(
        _pack_row_with_inputs(docs, "doc_id", "text"), benchmark
    )
    return annotated.filter("n_removed = 0").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, repeating each document for every ``epoch`` it is selected in.

    Null sources form one group, texts without words are excluded, and duplicate rows are selected
    together. An existing ``epoch`` column is overwritten.
    """
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    text = text_or_empty()
    packed = _pack_row_with_inputs(docs, "doc_id", "source", "text")
    mixed = mix_sources(packed, weights, word_count(text), prose_quality_score(text))
    row_with_epoch = col("row").withField("epoch", col("epoch"))
    return repeat_by_epoch(mixed).select(row_with_epoch.alias("row")).select("row.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the cluster's shared directory and read by
    the next stage. It is deleted once the next stage's output has been written.
    """

    @materialized
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream_stages, (_, stage) = stages
        return stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(read_documents(spark, sf_dir), STAGES)


def _pack_row_with_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and pack the full row into a ``row`` struct to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("row"))
