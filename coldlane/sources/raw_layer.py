"""The raw layer: landing tables that hold a run's inputs before downstream transformations."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldlane.operators.concurrency import run_concurrently
from coldlane.operators.lineage import materialize_if_large
from coldlane.sources import loaders
from coldlane.sources.csv_exports import read_export
from coldlane.sources.inputs import (
    check_input,
    conform_to_schema,
    empty_table,
    read_input,
)
from coldlane.sources.schemas import INPUT_SCHEMAS
from coldlane.sources.store import TableStore
from coldlane.sources.translations import default_translations

# Target raw table for each input.
RAW_TABLES = {
    "order_lines": "raw_sales_order_line",
    "freight_loads": "raw_load_freight",
    "contract_prices": "raw_contract_pricing",
    "customer_reference": "raw_customer_reference",
    "product_master": "raw_product_master",
    "shipto_reference": "raw_shipto_reference",
    "commodity_reference": "raw_commodity_reference",
    "commodity_mapping": "raw_commodity_mapping",
    "non_produce_items": "raw_non_produce_items",
    "code_translations": "raw_code_translations",
    "dated_contracts": "raw_dated_contract",
}

_EXPORT_LOADERS = {
    "order_lines": loaders.raw_sales_lines,
    "freight_loads": loaders.raw_loads,
    "contract_prices": loaders.raw_contract_prices,
    "commodity_mapping": loaders.raw_commodity_mapping,
    "non_produce_items": loaders.raw_non_produce_items,
}
EXPORTS = tuple(_EXPORT_LOADERS)

# Tables that can be written concurrently, each mapped to a function that builds its DataFrame.
LoadStage = Mapping[str, Callable[[], DataFrame]]


class RawSource(ABC):
    """Base class for data sources that populate the raw layer."""

    # Raw tables that this source leaves empty.
    unloaded: tuple[str, ...] = ()

    @abstractmethod
    def schemas(self) -> Mapping[str, StructType]:
        """Return the fixed schema of each raw table."""

    @abstractmethod
    def loads(self, store: TableStore) -> list[LoadStage]:
        """Return the load stages in order. Each may read earlier stages' output from ``store``."""

    @abstractmethod
    def read_input(self, store: TableStore, name: str) -> DataFrame:
        """Read a loaded raw table with the schema of the input table ``name``."""


class MasterFiles(RawSource):
    """Parquet transactions and maintained master data, loaded as is with no rows rejected."""

    def __init__(
        self, spark: SparkSession, data_dir: str, with_dated_contracts: bool = False
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = dict(RAW_TABLES)
        if not with_dated_contracts:
            del self.tables["dated_contracts"]

    def schemas(self):
        return {table: INPUT_SCHEMAS[name] for name, table in self.tables.items()}

    def loads(self, store):
        run_concurrently(
            self.spark, partial(check_input, self.spark, self.data_dir), self.tables
        )
        read_table = partial(read_input, self.spark, self.data_dir)
        return [
            {table: partial(read_table, name) for name, table in self.tables.items()}
        ]

    def read_input(self, store, name):
        return store.read(RAW_TABLES[name])


class CsvExports(RawSource):
    """The five CSV exports, each stored as ``<name>.csv`` in ``folder``.

    The exports contain no ship-to locations or commodity hierarchy, so those tables stay empty.

    Args:
        translations: Lookup table of HQ codes and commodity spellings, replacing the built-in one.
        read_options: Forwarded to :func:`~coldlane.sources.csv_exports.read_export`.
    """

    unloaded = ("raw_shipto_reference", "raw_commodity_reference")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        translations: DataFrame | None = None,
        **read_options,
    ):
        self.spark = spark
        self.folder = folder
        self.translations = (
            default_translations(spark) if translations is None else translations
        )
        self.read_options = read_options

    def schemas(self):
        empty_dfs = {
            name: empty_table(self.spark, INPUT_SCHEMAS[name]) for name in EXPORTS
        }
        accounts_df = loaders.distinct_accounts(empty_dfs["order_lines"])
        items_df = loaders.distinct_items(empty_dfs["order_lines"])
        return {
            **{
                RAW_TABLES[name]: _EXPORT_LOADERS[name](empty_dfs[name]).schema
                for name in EXPORTS
            },
            "raw_customer": accounts_df.schema,
            "raw_item": items_df.schema,
            "raw_customer_reference": loaders.build_customer_master(accounts_df).schema,
            "raw_product_master": loaders.product_master(items_df).schema,
            "raw_shipto_reference": INPUT_SCHEMAS["shipto_reference"],
            "raw_commodity_reference": INPUT_SCHEMAS["commodity_reference"],
        }

    def loads(self, store):
        exports = {
            name: read_export(
                self.spark, f"{self.folder}/{name}.csv", name, **self.read_options
            )
            for name in EXPORTS
        }
        # The order lines export feeds three tables, so materialize it to avoid reparsing the CSV.
        lines_df = exports["order_lines"] = materialize_if_large(exports["order_lines"])
        export_stage = {
            **{
                RAW_TABLES[name]: partial(_EXPORT_LOADERS[name], exports[name])
                for name in EXPORTS
            },
            "raw_customer": partial(loaders.distinct_accounts, lines_df),
            "raw_item": partial(loaders.distinct_items, lines_df),
        }
        master_data_stage = {
            "raw_customer_reference": lambda: loaders.build_customer_master(
                store.read("raw_customer")
            ),
            "raw_product_master": lambda: loaders.product_master(
                store.read("raw_item")
            ),
        }
        return [export_stage, master_data_stage]

    def read_input(self, store, name):
        if name == "code_translations":
            return self.translations
        column_renames = {
            "charged": "load_shipping_charged",
            "cost": "load_shipping_cost",
        }
        raw_df = store.read(RAW_TABLES[name]).withColumnsRenamed(column_renames)
        return conform_to_schema(raw_df, INPUT_SCHEMAS[name])


def load_export(store: TableStore, path: str, name: str, **read_options) -> DataFrame:
    """Overwrite an export's raw table with the data at ``path`` and return the stored table."""
    export_df = read_export(store.spark, path, name, **read_options)
    return store.write(RAW_TABLES[name], _EXPORT_LOADERS[name](export_df))


def load_legacy_export(store: TableStore, path: str, **read_options) -> DataFrame:
    """Write the legacy export's order lines and distinct accounts, and return the stored lines."""
    legacy_df = materialize_if_large(
        read_export(store.spark, path, "legacy_order_lines", **read_options)
    )
    store.write(
        "raw_legacy_customer",
        loaders.distinct_accounts(legacy_df, name="customer_name"),
    )
    return store.write("raw_legacy_order_line", loaders.raw_legacy_lines(legacy_df))
