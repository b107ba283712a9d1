"""Synthetic test corpora and helpers for running operators with edge-case column names."""

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coldlane.sql_specs import SqlSpecs

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns, plus two that need quoting.
EDGE_CASE_COLUMNS = [
    *"_findings _key _match _lookup__key _doc doc row key count start line host weight".split(),
    "a.b",
    "two words",
]
# Names that collide with operator output columns, including one that differs only in case.
STALE_OUTPUT_COLUMNS = (
    "N_Words n_removed kept kept_text score secrets size n_tokens n_dropped".split()
)


def random_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    """Generate a text of ``n_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_rows_with_ids(
    texts: Iterable[str | None], first: int = 1, **columns
) -> list[dict]:
    """Build one row per text, with consecutive IDs starting at ``first``."""
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, first)
    ]


def edge_case_rows() -> list[dict]:
    """Return rows covering nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    passage = random_text(-1, 60)
    long_text = random_text(-2, 150_000)
    texts = [
        None,
        "",
        " \t\n\r\v\f",
        "é 😀\0 x",
        "x" * 70_000,
        f"{long_text} {passage}",
        passage,
    ]
    duplicate_row = {
        "doc_id": -7,
        "text": random_text(-3, 70),
        "lang": "en",
        "source": "odd",
    }
    return [
        *make_rows_with_ids(texts, first=10**12, lang="en", source="odd"),
        duplicate_row,
        duplicate_row,
        {**duplicate_row, "text": random_text(-4, 70)},
        {"doc_id": None, "text": f"{passage} again"},
        {"doc_id": None, "text": random_text(-5, 70)},
        {"doc_id": None, "text": None},
    ]


def make_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the row index in ``position`` and each edge-case and stale column."""
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in ("position", *EDGE_CASE_COLUMNS, *STALE_OUTPUT_COLUMNS):
        table = table.append_column(name, pa.array(range(len(rows)), pa.int64()))
    return spark.createDataFrame(table).repartition(3, "position")


def apply(
    spark: SparkSession, operator: Callable[..., DataFrame], rows: list[dict]
) -> list[dict]:
    """Run an operator, assert that it preserves every input row, and return its output in input order."""
    result = operator(make_documents_df(spark, rows))
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    output_rows = sorted(result.toArrow().to_pylist(), key=lambda row: row["position"])
    for position, (output_row, input_row) in enumerate(
        zip(output_rows, rows, strict=True)
    ):
        assert input_row.items() <= output_row.items()
        assert {output_row[name] for name in EDGE_CASE_COLUMNS} == {position}
    return output_rows


def sample_rows(data_dir: str, name: str = "documents") -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column."""
    return {row[df.columns[0]]: row for row in df.toArrow().to_pylist()}


def run_sql_spec(name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL spec in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).to_view(
                table
            )
        return connection.sql(SqlSpecs().standalone(name)).to_arrow_table()
