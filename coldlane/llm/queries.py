"""Corpus jobs with production settings that run on a directory of Parquet tables.

Each job returns one row per input row. Where an operator removes spans from a document, the output
includes a digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from coldlane.functions.columns import named_columns
from coldlane.llm.columns import text_or_empty, split_words
from coldlane.llm.decontamination import remove_benchmark_passages
from coldlane.llm.language import identify_language, train_language_model
from coldlane.llm.line_dedup import (
    drop_boilerplate_lines,
    extract_host,
    extract_visible_text,
)
from coldlane.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_quality_score,
    word_count,
)
from coldlane.llm.near_dedup import group_near_copies
from coldlane.llm.quality import evaluate_quality, train_quality_model
from coldlane.llm.secret_scan import RANDOM_TOKEN_KIND, SECRET_PATTERNS, scan_secrets
from coldlane.llm.substring_dedup import remove_earlier_passages
from coldlane.llm.suffix_dedup import remove_repeated_bytes
from coldlane.llm.token_counts import SENTENCE_PATTERN, count_tokens
from coldlane.operators.lineage import materialize
from coldlane.sources.filesystem import is_file_within_size

SOURCE_WEIGHTS = (1, 2, 3)
_SMALL_FILE_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    A single small file would be read by one task, so it is repartitioned to use all cores.
    """
    docs = read_table(spark, data_dir, "documents")
    if not is_file_within_size(
        spark, f"{data_dir}/documents.parquet", _SMALL_FILE_BYTES
    ):
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences and report counts and a digest per document."""
    digest = sha2(concat_ws(" ", split_words(col("kept_text"))), 256)
    deduplicated = remove_earlier_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", *named_columns(kept_sha256=digest)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per known pattern and the spans of all its secrets."""

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    pattern_matches = F.filter(
        "secrets", lambda span: span["kind"] != RANDOM_TOKEN_KIND
    )
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        *named_columns(
            base_sha256=sha2(format_spans(pattern_matches), 256),
            spans=format_spans(col("secrets")),
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words taken per document for a corpus-sized mix, capped at 3 epochs."""
    metrics = named_columns(
        size=word_count(text_or_empty()), quality=prose_quality_score(text_or_empty())
    )
    docs = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", *metrics)
    )
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    mixed = mix_sources(docs, weights, col("size"), col("quality"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    clustered = group_near_copies(read_documents(spark, data_dir))
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per sentence."""
    counts = count_tokens(read_documents(spark, data_dir), SENTENCE_PATTERN)
    return counts.select(
        "doc_id",
        "n_tokens",
        "n_crossing",
        "n_unassigned",
        *named_columns(n_sections="bigint(size(section_tokens))"),
        *named_columns(section_tokens="array_join(section_tokens, ',')"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and drop boilerplate lines repeated within its host."""
    page_columns = named_columns(
        host=extract_host(col("url")), text=extract_visible_text(col("html"))
    )
    pages = materialize(
        read_table(spark, data_dir, "pages").select("page_id", *page_columns)
    )
    cleaned = drop_boilerplate_lines(pages, "host")
    return cleaned.select("page_id", "host", "n_lines", "n_dropped", "kept_text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third marked ``held_out`` is excluded from training."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_language(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return remove_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        *named_columns(
            n_hit="n_removed",
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="n_removed > 0",
        ),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report counts and a digest per document."""
    summary_columns = named_columns(
        n_spans="bigint(size(removed_spans))", kept_sha256="sha2(kept_bytes, 256)"
    )
    deduplicated = remove_repeated_bytes(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and keep flags, using good, non-toxic documents as the trusted set."""
    docs = read_documents(spark, data_dir)
    trusted = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = evaluate_quality(docs, train_quality_model(docs, trusted))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "log_ratio")
