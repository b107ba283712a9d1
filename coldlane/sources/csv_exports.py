"""Header definitions, readers and a writer for the order system's CSV exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from coldlane.functions.columns import named_columns
from coldlane.functions.parsing import parse_number, require_parsed
from coldlane.sources.inputs import SchemaMismatchError
from coldlane.sources.schemas import INPUT_SCHEMAS

BATCH_HEADER = "BatchID"

# Header row of each export, in the column order of its input schema.
EXPORT_HEADERS = {
    "order_lines": "salesId,loadId,shipTo,HQ_Name,CustomerProgramStatus,itemId,checkOut,qty,"
    "FOB_Post_Adj,price,Mode_of_Delivery,Commodity Name,Product Name,BatchID",
    "freight_loads": "loadId,carrierName,warehouse,shipDate,loadShippingCharged,loadShippingCost,"
    "loadPallets,BatchID",
    "contract_prices": "Customer_HQ,Commodity,Contract_FOB,CustomerProgramStatus,BatchID",
    "commodity_mapping": "ItemID,CommodityID",
    "non_produce_items": "ItemID,ExcludeReason",
    "legacy_order_lines": "FactKey,salesId,loadId,shipTo,Name,HQ Name,Status,itemId,checkOut,qty,"
    "FOB_Post_Adj,price",
}

# RFC 4180 quoting. Whitespace is preserved because it distinguishes a mistyped ID from a valid one.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_export(
    spark: SparkSession,
    path: str,
    name: str,
    *,
    batch_id: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV export (a file or directory) into the schema of the input table ``name``.

    Columns are matched by header in any order, and extra columns are ignored. Types are not
    inferred, so IDs keep their leading zeros. Empty strings become null. A missing column,
    inconsistent headers across files, or an unparseable numeric field fails the read, regardless
    of downstream filters and projections.

    Args:
        batch_id: The batch ID to use if the export has no batch column.
        multiline: Whether fields may contain line breaks. Multiline files are not splittable, so a
            large export should be delivered as multiple files or without embedded line breaks.
    """
    headers = EXPORT_HEADERS[name].split(",")
    actual_headers = (
        spark.read.options(**_DIALECT, multiLine=multiline).csv(path).columns
    )
    defaults = {BATCH_HEADER: lit(batch_id)} if batch_id is not None else {}
    missing = [
        header
        for header in headers
        if header not in actual_headers and header not in defaults
    ]
    if missing:
        raise SchemaMismatchError(f"{path} lacks the columns {', '.join(missing)}")

    raw_df = spark.read.options(**_read_options(multiline)).csv(
        path, _text_schema(actual_headers)
    )
    columns = [
        f"`{header}`" if header in actual_headers else defaults[header]
        for header in headers
    ]
    return _to_input_schema(raw_df.select(*columns), name)


def stream_export(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Stream export files from ``folder``. Each file must have exactly the declared header."""
    schema = _text_schema(EXPORT_HEADERS[name].split(","))
    reader = spark.readStream.options(**_read_options(multiline=True), **options)
    return _to_input_schema(reader.csv(folder, schema), name)


def write_export(
    df: DataFrame,
    path: str,
    name: str,
    rows_per_file: int = 1_000_000,
    compression: str = "none",
) -> None:
    """Write the input table ``name`` to a new directory as CSV files that can load in parallel."""
    export_df = df.select(*INPUT_SCHEMAS[name].names).toDF(
        *EXPORT_HEADERS[name].split(",")
    )
    writer = export_df.write.options(**_DIALECT, maxRecordsPerFile=rows_per_file)
    writer.csv(path, compression=compression)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, matching CSV exports, which cannot distinguish the two."""
    return df.selectExpr(
        *(
            (
                f"IF({column} = '', NULL, {column}) AS {column}"
                if dtype == "string"
                else column
            )
            for column, dtype in df.dtypes
        )
    )


def _read_options(multiline: bool) -> dict[str, object]:
    return {
        **_DIALECT,
        "multiLine": multiline,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Defaults to the NUL character, which would then be dropped from quoted fields.
        "charToEscapeQuoteEscaping": '"',
    }


def _text_schema(headers: list[str]) -> StructType:
    return StructType([StructField(header, StringType()) for header in headers])


def _to_input_schema(raw_df: DataFrame, name: str) -> DataFrame:
    schema = INPUT_SCHEMAS[name]
    typed_cols = named_columns(**{field.name: _cast_field(field) for field in schema})
    # The generator blocks predicate pushdown and column pruning, so every value is validated.
    return blank_to_null(raw_df.toDF(*schema.names)).select(
        inline(array(struct(*typed_cols)))
    )


def _cast_field(field: StructField) -> str | Column:
    dtype = field.dataType.simpleString()
    if isinstance(field.dataType, StringType):
        return field.name
    if isinstance(field.dataType, DecimalType):
        return require_parsed(parse_number(field.name, dtype), field.name)
    return require_parsed(expr(f"try_cast({field.name} AS {dtype})"), field.name)
