"""Warehouse table definitions and their dependency graph."""

from collections.abc import Callable, Sequence
from contextvars import copy_context
from functools import partial, wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from coldlane.operators.concurrency import run_concurrently
from coldlane.operators.joins import union_all
from coldlane.operators.lineage import materialize
from coldlane.operators.sizing import is_small, use_smaller_splits
from coldlane.sources.inputs import read_input
from coldlane.warehouse import (
    calculations,
    dimensions,
    exceptions,
    facts,
    reports,
    staging,
)
from coldlane.warehouse.policy import Policy

TableDefinition = Callable[["Warehouse"], DataFrame]


def table(define: TableDefinition) -> property:
    """Expose a table definition as a property that is resolved on first access and memoized."""

    @wraps(define)
    def resolve(warehouse: "Warehouse") -> DataFrame:
        return warehouse._resolve(define.__name__, partial(define, warehouse))

    return property(resolve)


def projection_of(full_table: str) -> Callable[[TableDefinition], property]:
    """Declare a table with the same rows as ``full_table`` and a subset of its columns.

    The projection is cheaper to compute than the full table. Once the full table is stored,
    reading it is cheaper still, so it is returned instead.
    """

    def decorator(define: TableDefinition) -> property:
        @wraps(define)
        def resolve_projection(warehouse: "Warehouse") -> DataFrame:
            is_stored = warehouse.is_stored(full_table)
            return warehouse.get(full_table) if is_stored else define(warehouse)

        return table(resolve_projection)

    return decorator


class Warehouse:
    """Exposes every warehouse table as a DataFrame attribute.

    Each table is computed from the inputs using only its upstream dependencies, unless a stored
    version has been attached, in which case that is read instead. The same definitions therefore
    support both queries on raw files and pipeline runs that store each layer before the next.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_input: Callable[[str], DataFrame],
        policy: Policy | None = None,
    ):
        self.spark = spark
        self.input = read_input
        self.policy = policy or Policy()
        self._stored: dict[str, Callable[[], DataFrame]] = {}
        self._frames: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}
        # Memoized tables must outlive the scratch scope of the job that first requests them.
        self._own_scope = copy_context()

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, policy: Policy | None = None
    ) -> "Warehouse":
        """Create a warehouse backed by the Parquet input tables in ``data_dir``."""
        return cls(spark, partial(read_input, spark, data_dir), policy)

    def get(self, name: str) -> DataFrame:
        """Return a table by name."""
        return getattr(self, name)

    def get_all(self, *names: str) -> list[DataFrame]:
        """Resolve tables concurrently, since assigning surrogate keys triggers Spark jobs."""
        return run_concurrently(self.spark, self.get, names)

    def attach(self, name: str, reader: Callable[[], DataFrame]) -> None:
        """Register ``reader`` as the table's source, so it is read instead of computed."""
        self._stored[name] = reader
        self._frames.pop(name, None)

    def is_stored(self, name: str) -> bool:
        """Return whether a stored version of the table is attached."""
        return name in self._stored

    def share(self, *names: str, **projections: Sequence[str]) -> "Warehouse":
        """Materialize independent tables concurrently for reuse by downstream steps.

        A table passed as a keyword argument is pruned to the listed columns, which must include
        every column those steps need.
        """
        columns = dict.fromkeys(names, ("*",)) | projections

        def materialize_table(name: str) -> None:
            df = self._own_scope.copy().run(
                materialize, self.get(name).select(*columns[name])
            )
            self.attach(name, lambda: df)

        missing = [name for name in columns if not self.is_stored(name)]
        with use_smaller_splits(self.spark):
            run_concurrently(self.spark, materialize_table, missing)
        return self

    def with_contract(self, lines: DataFrame) -> DataFrame:
        """Add ``contract_price_key``, ``contract_fob`` and ``match_tier`` to enriched lines."""
        return facts.with_sheet_price(lines, self.stg_contract_pricing)

    def sales_fact_of(self, clean_lines: DataFrame) -> DataFrame:
        """Build the sales fact for any lines, e.g. a new batch, using this warehouse's master data."""
        lines = facts.produce_lines(clean_lines, self.stg_product_master)
        keyed = facts.with_dimension_keys(
            lines, *self.get_all("dim_customer", "product_keys")
        )
        return facts.build_sales_fact(self.with_contract(keyed))

    def priced_lines_of(self, clean_lines: DataFrame) -> DataFrame:
        """Like :meth:`sales_fact_of`, without dimension keys."""
        return facts.with_measures(self.with_contract(self._described(clean_lines)))

    def _described(self, clean_lines: DataFrame) -> DataFrame:
        products, customers = self.get_all(
            "stg_product_master", "stg_customer_reference"
        )
        lines = facts.with_customer(
            facts.produce_lines(clean_lines, products), customers
        )
        return facts.with_commodity(lines, products)

    def _resolve(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._frames:
                self._frames[name] = self._own_scope.copy().run(
                    self._stored.get(name, build)
                )
            return self._frames[name]

    # Staging

    @projection_of("stg_sales_order_line")
    def typed_lines(self):
        """All sales lines, parsed into typed columns but not checked for duplicates."""
        return staging.parse_sales_lines_with_revenue(self.input("order_lines"))

    @table
    def typed_loads(self):
        return staging.parse_loads(self.input("freight_loads"))

    @table
    def load_modes(self):
        return staging.load_modes(self.input("order_lines"))

    @table
    def stg_sales_order_line(self):
        return staging.stage_sales_lines(self.input("order_lines"))

    @table
    def freight_classification(self):
        return staging.classify_loads(self.typed_loads, self.load_modes)

    @table
    def stg_load_freight(self):
        return staging.stage_loads(self.typed_loads, self.load_modes)

    @table
    def stg_contract_pricing(self):
        return staging.stage_contract_prices(
            self.input("contract_prices"), self.input("code_translations")
        )

    @table
    def stg_product_master(self):
        return staging.stage_products(
            self.input("product_master"),
            self.input("commodity_mapping"),
            self.input("non_produce_items"),
        )

    @table
    def stg_customer_reference(self):
        return staging.stage_customers(
            self.input("customer_reference"), self.policy.accept_spaced_open_market
        )

    # Dimensions

    @table
    def dim_date(self):
        return dimensions.build_date_dimension(
            self.typed_lines, self.policy.fiscal_start_month
        )

    @table
    def dim_commodity(self):
        return dimensions.build_commodity_dimension(self.input("commodity_reference"))

    @table
    def dim_carrier(self):
        return dimensions.build_carrier_dimension(self.stg_load_freight)

    @table
    def dim_shipto(self):
        return dimensions.build_shipto_dimension(self.input("shipto_reference"))

    @table
    def dim_product(self):
        return dimensions.build_product_dimension(
            self.stg_product_master, self.dim_commodity
        )

    @table
    def dim_customer(self):
        return dimensions.build_customer_dimension(self.stg_customer_reference)

    @table
    def dim_customer_status(self):
        return dimensions.build_status_dimension(self.dim_customer)

    @projection_of("dim_product")
    def product_keys(self):
        """Products with their surrogate keys, but without commodity keys."""
        return dimensions.product_keys(self.stg_product_master)

    @table
    def product_hierarchy(self):
        return reports.product_hierarchy(self.dim_product, self.dim_commodity)

    # Facts

    @table
    def fact_load_freight(self):
        self.share("stg_load_freight")
        return facts.build_freight_fact(self.stg_load_freight, self.dim_carrier)

    @table
    def freight_fact_with_suspects(self):
        self.share("stg_load_freight")
        return facts.freight_fact_with_suspects(self.stg_load_freight, self.dim_carrier)

    @projection_of("fact_load_freight")
    def clean_loads(self):
        """Freight fact rows without carrier keys."""
        return self.stg_load_freight.filter("is_clean = 1")

    @table
    def fact_contract_price(self):
        return facts.build_contract_fact(
            *self.get_all("stg_contract_pricing", "dim_customer", "dim_commodity")
        )

    @table
    def clean_lines(self):
        """Staged lines that pass quality checks. Large inputs are scanned for duplicates only once."""
        if self.is_stored("stg_sales_order_line") or not is_small(
            self.input("order_lines")
        ):
            return self.stg_sales_order_line.filter("is_clean = 1")
        return staging.clean_sales_lines(self.input("order_lines"))

    @table
    def produce_lines(self):
        return facts.produce_lines(self.clean_lines, self.stg_product_master)

    @projection_of("fact_sales_order_line")
    def commodity_lines(self):
        """Sales fact lines enriched with commodity only."""
        return facts.with_commodity(self.produce_lines, self.stg_product_master)

    @projection_of("fact_sales_order_line")
    def described_lines(self):
        """Sales fact lines enriched with commodity, customer HQ and customer status."""
        return self._described(self.clean_lines)

    @projection_of("fact_sales_order_line")
    def priced_lines(self):
        """The sales fact without its customer and product keys."""
        return self.priced_lines_of(self.clean_lines)

    @table
    def fact_sales_order_line(self):
        clean_lines, *_ = self.get_all("clean_lines", "dim_customer", "product_keys")
        return self.sales_fact_of(clean_lines)

    # Calculations

    @table
    def calc_freight_summary(self):
        return calculations.build_freight_summary(
            self.fact_load_freight, self.policy.fiscal_start_month
        )

    @table
    def calc_load_utilization(self):
        return calculations.build_load_utilization(self.fact_load_freight)

    @table
    def calc_fob_variance_summary(self):
        return calculations.build_variance_summary(self.fact_sales_order_line)

    @table
    def freight_allocation(self):
        return calculations.freight_allocation(
            self.fact_sales_order_line, self.clean_loads
        )

    @table
    def calc_customer_performance(self):
        return calculations.build_customer_performance(
            self.fact_sales_order_line, self.clean_loads
        )

    @projection_of("calc_customer_performance")
    def customer_sales(self):
        """Each customer's monthly sales, without allocated freight."""
        return calculations.customer_sales(self.fact_sales_order_line)

    # Exceptions

    @table
    def keyed_line_exceptions(self):
        return exceptions.line_exceptions(self.fact_sales_order_line)

    @projection_of("keyed_line_exceptions")
    def line_exceptions(self):
        """Sales fact lines flagged as exceptions, without dimension keys."""
        return exceptions.line_exceptions(self.priced_lines)

    @table
    def exc_missing_contract_pricing(self):
        return exceptions.find_missing_contract_pricing(
            self.keyed_line_exceptions, self.stg_customer_reference
        )

    @table
    def exc_negative_fob_variance(self):
        return exceptions.negative_variance(
            self.line_exceptions, self.stg_customer_reference, self.stg_product_master
        )

    @table
    def exc_negative_freight_margin(self):
        return exceptions.find_negative_freight_margin(self.clean_loads)

    @table
    def exc_missing_mappings(self):
        return exceptions.find_missing_mappings(
            self.stg_product_master,
            self.input("order_lines"),
            self.stg_customer_reference,
        )

    @table
    def exc_data_quality(self):
        return exceptions.find_data_quality_violations(
            self.stg_sales_order_line, self.stg_load_freight, self.stg_contract_pricing
        )

    @table
    def sales_log_entries(self):
        """Log entries for the two sales exception tables, built in one pass unless both are stored."""
        sources = ("exc_missing_contract_pricing", "exc_negative_fob_variance")
        if all(map(self.is_stored, sources)):
            return exceptions.sales_log_entries(
                union_all(self.get(name) for name in sources)
            )
        return exceptions.sales_log_entries(self.line_exceptions)

    @table
    def exc_master(self):
        other_tables = (
            "exc_negative_freight_margin",
            "exc_missing_mappings",
            "exc_data_quality",
        )
        return exceptions.build_exception_log(
            *self.get_all("sales_log_entries", *other_tables)
        )

    # Reports

    @table
    def rpt_executive_summary(self):
        return reports.build_executive_summary(
            *self.get_all(
                "customer_sales", "calc_freight_summary", "calc_load_utilization"
            ),
            self.policy.fiscal_start_month,
        )

    @table
    def rpt_fob_variance_detail(self):
        self.share("calc_fob_variance_summary", "product_hierarchy")
        monthly_variance = self.calc_fob_variance_summary
        products = self.product_hierarchy
        return reports.build_variance_detail(
            monthly_variance, self.dim_customer, products
        )

    @table
    def rpt_freight_performance(self):
        return reports.build_freight_performance(
            self.calc_freight_summary, self.calc_load_utilization
        )

    @table
    def rpt_exception_summary(self):
        return reports.build_exception_summary(self.exc_master)

    @table
    def rpt_exception_open(self):
        return reports.build_open_exception_queue(self.share("exc_master").exc_master)

    @table
    def rpt_customer_scorecard(self):
        return reports.build_customer_scorecard(
            self.share("calc_customer_performance").calc_customer_performance,
            self.sales_log_entries,
            self.policy.recent_months_cross_year,
        )

    @table
    def rpt_load_efficiency_by_shipto(self):
        return reports.build_load_efficiency_by_shipto(
            self.priced_lines, self.clean_loads
        )
