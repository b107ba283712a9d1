"""Readers for the input tables, each stored as ``<name>.parquet`` (a file or directory)."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from coldlane.sources.schemas import INPUT_SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def check_input(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate an input's schema, since a missing Parquet column would be silently read as null."""
    actual_types = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in INPUT_SCHEMAS[name]
    }
    mismatches = [
        f"{column} should be {expected} but is {actual_types.get(column, 'missing')}"
        for column, expected in expected_types.items()
        if actual_types.get(column) != expected
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Embed a few rows as a plan literal, which has a known size and needs no Python workers."""
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(inline(from_json(lit(rows_json), ArrayType(schema))))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema).limit(0)
