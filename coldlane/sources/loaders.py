"""Transform CSV exports into raw tables.

The exports include no customer or product master, so both are derived from the sales lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from coldlane.functions.columns import named_columns
from coldlane.functions.decimals import FREIGHT, PRICE
from coldlane.functions.parsing import parse_money, parse_number, parse_serial_date
from coldlane.sources.inputs import conform_to_schema
from coldlane.sources.schemas import INPUT_SCHEMAS

# Value of the source_system column for each export.
SOURCE_SYSTEMS = {
    "order_lines": "FACT_BASE",
    "freight_loads": "ORDER_LEVEL_QUERY",
    "contract_prices": "CONTRACT_UNIFIED",
    "commodity_mapping": "COMMODITY_MAPPING",
    "non_produce_items": "NON_PRODUCE_MAPPING",
}

# Lines missing a sales order ID or load ID are filtered out.
IS_LOADABLE = "sales_id IS NOT NULL AND load_id IS NOT NULL"


def _source_system_column(export_name: str) -> Column:
    return expr(f"'{SOURCE_SYSTEMS[export_name]}' AS source_system")


def raw_sales_lines(order_lines: DataFrame) -> DataFrame:
    """Return lines that have both a sales order ID and a load ID, cast to the raw schema."""
    return cast_sales_lines(order_lines.filter(IS_LOADABLE))


def cast_sales_lines(order_lines: DataFrame) -> DataFrame:
    """Cast lines to the raw schema. An unparseable adjusted price falls back to the order price."""
    return order_lines.select(
        "sales_id",
        "load_id",
        "ship_to",
        "hq_name",
        "customer_program_status",
        "item_id",
        "check_out",
        "qty",
        *named_columns(
            fob_post_adj=coalesce(parse_number("fob_post_adj", PRICE), "price")
        ),
        "price",
        "mode_of_delivery",
        _source_system_column("order_lines"),
        "batch_id",
    )


def raw_loads(freight_loads: DataFrame) -> DataFrame:
    """Return all freight loads with the shipping charge and cost parsed as decimal amounts."""
    return freight_loads.select(
        "load_id",
        "carrier_name",
        "warehouse",
        "ship_date",
        *named_columns(
            charged=parse_money("load_shipping_charged", FREIGHT),
            cost=parse_money("load_shipping_cost", FREIGHT),
        ),
        "load_pallets",
        _source_system_column("freight_loads"),
        "batch_id",
    )


def raw_contract_prices(contract_prices: DataFrame) -> DataFrame:
    """Return all contract sheet rows with the FOB price parsed as a decimal amount."""
    return contract_prices.select(
        "customer_hq",
        "commodity",
        *named_columns(contract_fob=parse_money("contract_fob", PRICE)),
        "customer_program_status",
        _source_system_column("contract_prices"),
        "batch_id",
    )


def raw_commodity_mapping(commodity_mapping: DataFrame) -> DataFrame:
    """Add the source system column to the item-to-commodity mapping."""
    return commodity_mapping.select("*", _source_system_column("commodity_mapping"))


def raw_non_produce_items(non_produce_items: DataFrame) -> DataFrame:
    """Add the source system column to the list of non-produce items."""
    return non_produce_items.select("*", _source_system_column("non_produce_items"))


def distinct_accounts(order_lines: DataFrame, name: str = "hq_name") -> DataFrame:
    """Return the distinct combinations of account attributes in the order lines.

    Args:
        name: The column to use as the customer name. Defaults to the HQ name.
    """
    return (
        order_lines.filter("ship_to IS NOT NULL")
        .select(
            "ship_to",
            *named_columns(customer_name=name),
            "hq_name",
            "customer_program_status",
        )
        .distinct()
        .select("*", _source_system_column("order_lines"))
    )


def distinct_items(order_lines: DataFrame) -> DataFrame:
    """Return the distinct combinations of item attributes in the order lines."""
    return (
        order_lines.filter("item_id IS NOT NULL")
        .select("item_id", "commodity_name", "product_name")
        .distinct()
        .select("*", _source_system_column("order_lines"))
    )


def build_customer_master(accounts: DataFrame) -> DataFrame:
    """Map :func:`distinct_accounts` output to active customers, using the HQ name as the HQ ID."""
    return accounts.select(
        *named_columns(customer_id="ship_to", customer_hq_id="hq_name"),
        "customer_name",
        *named_columns(
            customer_hq_name="hq_name",
            customer_status_key="customer_program_status",
            customer_status="customer_program_status",
            active_flag="'Y'",
        ),
        "source_system",
    )


def product_master(items: DataFrame) -> DataFrame:
    """Map :func:`distinct_items` output to active products. The commodity name is display-only."""
    return items.select(
        "item_id",
        "commodity_name",
        *named_columns(item_description="product_name", active_flag="'Y'"),
        "source_system",
    )


def raw_legacy_lines(legacy_order_lines: DataFrame) -> DataFrame:
    """Return all legacy order lines with the spreadsheet serial timestamp parsed as a ship date."""
    return legacy_order_lines.select(
        "fact_key",
        "sales_id",
        "load_id",
        "ship_to",
        "hq_name",
        "customer_program_status",
        "item_id",
        *named_columns(ship_date=parse_serial_date("check_out")),
        "qty",
        *named_columns(fob_post_adj="coalesce(fob_post_adj, price)"),
        "price",
        _source_system_column("order_lines"),
    )


def convert_legacy_to_order_lines(legacy_df: DataFrame) -> DataFrame:
    """Conform :func:`raw_legacy_lines` output to the current schema for any order line job."""
    check_out_expr = "concat(month(ship_date), '/', day(ship_date), '/', left(ship_date, 4), ' 0:00')"
    return conform_to_schema(
        legacy_df.select("*", *named_columns(check_out=check_out_expr)),
        INPUT_SCHEMAS["order_lines"],
    )
