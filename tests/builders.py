"""Builders for synthetic test input rows.

Each builder returns one valid row. The defaults are consistent: the order line references the
load, customer and item, and sells at the contract price. Tests override only the fields they need.
"""

from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from coldlane import Policy, Warehouse
from coldlane.sources.schemas import INPUT_SCHEMAS

BATCH = "2024-03-11 06:00:00"


def _make_row_builder(**defaults) -> Callable[..., dict]:
    def build(**overrides) -> dict:
        assert overrides.keys() <= defaults.keys()
        return defaults | overrides

    return build


_SALE = {
    "sales_id": "S1",
    "load_id": "L1",
    "ship_to": "C1",
    "hq_name": "Acme",
    "customer_program_status": "Contract",
    "item_id": "P1",
}
line = _make_row_builder(
    **_SALE,
    check_out="3/5/2024 7:03",
    qty=10,
    fob_post_adj="20",
    price=20,
    mode_of_delivery="Dlv",
    commodity_name="BEET",
    product_name="Beets 25 lb",
    batch_id=BATCH,
)
legacy_line = _make_row_builder(
    **_SALE,
    fact_key=1,
    customer_name="Acme 1",
    check_out=45e3,
    qty=10,
    fob_post_adj=20,
    price=20,
)
load = _make_row_builder(
    load_id="L1",
    carrier_name="Swift",
    warehouse="North",
    ship_date="2024-03-05",
    load_shipping_charged="1000",
    load_shipping_cost="800",
    load_pallets=24,
    batch_id=BATCH,
)
customer = _make_row_builder(
    customer_id="C1",
    customer_hq_id="Acme",
    customer_name="Acme 1",
    customer_hq_name="Acme",
    customer_status_key="CT",
    customer_status="Contract",
    customer_region="Coast",
    customer_segment="Retail",
    sales_rep_id="R1",
    active_flag="Y",
    batch_id=BATCH,
)
location = _make_row_builder(
    ship_to_id="C1",
    customer_id="C1",
    ship_to_name="Depot",
    city="Town",
    state_province="TS",
    active_flag="Y",
    batch_id=BATCH,
)
rule = _make_row_builder(
    contract_price_key="K1",
    customer_id=None,
    customer_hq_id="Acme",
    item_id=None,
    commodity_id="Beet",
    contract_fob_price="20",
    effective_date="2024-01-01",
    expiration_date="2024-12-31",
    contract_type="Contract",
    contract_status="Active",
    batch_id=BATCH,
)
sheet_price = _make_row_builder(
    customer_hq="ACME",
    commodity="Beets",
    contract_fob="$20.00",
    customer_program_status="Contract",
    batch_id=BATCH,
)
translation = _make_row_builder(
    source_text="ACME", code_kind="HQ", canonical_name="Acme"
)
product = _make_row_builder(
    item_id="P1",
    commodity_id=None,
    item_description="Beets 25 lb",
    item_category="Vegetable",
    pack_size="25 lb",
    unit_of_measure="CASE",
    organic_conventional_flag="Conventional",
    active_flag="Y",
    weight_per_case="25",
    batch_id=BATCH,
)
mapping = _make_row_builder(item_id="P1", commodity_id="Beet")
exclusion = _make_row_builder(item_id="FEE", exclude_reason="Service charge")
commodity = _make_row_builder(
    commodity_id="Beet",
    commodity_name="Beet",
    commodity_group="Roots",
    commodity_category="Vegetable",
    seasonality_window="Jun,Jul",
    active_flag="Y",
)
harvest = _make_row_builder(
    planting_id=1,
    commodity_id="Beet",
    ranch="Home",
    harvest_month="2024-06-01",
    planned_cases=100,
)
decision = _make_row_builder(
    decision_id=1,
    exception_id="NFM-L1",
    status="IN_REVIEW",
    note="Asked the carrier",
    resolver="pat",
    decided_at="3/12/2024 9:30",
    batch_id=BATCH,
)

BUILDERS = {
    "order_lines": line,
    "legacy_order_lines": legacy_line,
    "freight_loads": load,
    "customer_reference": customer,
    "shipto_reference": location,
    "dated_contracts": rule,
    "contract_prices": sheet_price,
    "code_translations": translation,
    "product_master": product,
    "commodity_mapping": mapping,
    "non_produce_items": exclusion,
    "commodity_reference": commodity,
    "planting_plan": harvest,
    "exception_decisions": decision,
}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of input table ``name``."""
    return spark.createDataFrame(_arrow_table(name, rows))


def make_warehouse(
    spark: SparkSession, policy: Policy | None = None, **tables
) -> Warehouse:
    """Build a warehouse from the given rows. Omitted tables use their default rows."""
    inputs = _with_defaults(tables)
    return Warehouse(spark, lambda name: table(spark, name, inputs[name]), policy)


def write_inputs(folder: Path, **tables) -> str:
    """Write all input tables as Parquet. Omitted tables use their default rows."""
    folder.mkdir(exist_ok=True)
    for name, rows in _with_defaults(tables).items():
        pq.write_table(_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for several, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def _with_defaults(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    defaults = {name: [build()] for name, build in BUILDERS.items()}
    defaults["code_translations"].append(
        translation(source_text="BEETS", code_kind="COMMODITY", canonical_name="Beet")
    )
    return defaults | tables


def _arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    typed_rows = [
        row
        | {
            column: Decimal(row[column])
            for column in decimal_columns
            if row[column] is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)
