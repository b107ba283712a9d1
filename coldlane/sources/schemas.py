"""Schemas of the warehouse's input tables. All columns are nullable."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def build_schema(names: str, **types: DataType) -> StructType:
    """Build a schema from space-separated ``names``. Columns not in ``types`` default to string."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


INPUT_SCHEMAS = {
    "order_lines": build_schema(
        "sales_id load_id ship_to hq_name customer_program_status item_id check_out qty"
        " fob_post_adj price mode_of_delivery commodity_name product_name batch_id",
        qty=DecimalType(18, 4),
        price=DecimalType(18, 6),
    ),
    "freight_loads": build_schema(
        "load_id carrier_name warehouse ship_date load_shipping_charged load_shipping_cost"
        " load_pallets batch_id",
        load_pallets=DecimalType(10, 2),
    ),
    "legacy_order_lines": build_schema(
        "fact_key sales_id load_id ship_to customer_name hq_name customer_program_status item_id"
        " check_out qty fob_post_adj price",
        fact_key=LongType(),
        check_out=DoubleType(),
        qty=DecimalType(18, 4),
        fob_post_adj=DecimalType(18, 6),
        price=DecimalType(18, 6),
    ),
    "customer_reference": build_schema(
        "customer_id customer_hq_id customer_name customer_hq_name customer_status_key"
        " customer_status customer_region customer_segment sales_rep_id active_flag batch_id"
    ),
    "shipto_reference": build_schema(
        "ship_to_id customer_id ship_to_name city state_province active_flag batch_id"
    ),
    "dated_contracts": build_schema(
        "contract_price_key customer_id customer_hq_id item_id commodity_id contract_fob_price"
        " effective_date expiration_date contract_type contract_status batch_id"
    ),
    "contract_prices": build_schema(
        "customer_hq commodity contract_fob customer_program_status batch_id"
    ),
    "code_translations": build_schema("source_text code_kind canonical_name"),
    "product_master": build_schema(
        "item_id commodity_id item_description item_category pack_size unit_of_measure"
        " organic_conventional_flag active_flag weight_per_case batch_id"
    ),
    "commodity_mapping": build_schema("item_id commodity_id"),
    "non_produce_items": build_schema("item_id exclude_reason"),
    "commodity_reference": build_schema(
        "commodity_id commodity_name commodity_group commodity_category seasonality_window"
        " active_flag"
    ),
    "planting_plan": build_schema(
        "planting_id commodity_id ranch harvest_month planned_cases",
        planting_id=LongType(),
        planned_cases=DecimalType(18, 4),
    ),
    "exception_decisions": build_schema(
        "decision_id exception_id status note resolver decided_at batch_id",
        decision_id=LongType(),
    ),
}
