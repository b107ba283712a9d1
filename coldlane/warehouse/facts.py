"""Fact tables built by joining clean loads, contract prices and sales lines to their dimensions."""

from datetime import date

from pyspark.sql import DataFrame

from coldlane.functions.columns import flag_columns, named_columns
from coldlane.functions.dates import date_key, date_literal
from coldlane.functions.parsing import normalize_code
from coldlane.functions.sales import (
    HQ_COMMODITY,
    LINE_KEY,
    NO_MATCH,
    composite_key,
    total_variance,
)
from coldlane.operators.joins import lookup, semi_join, anti_join
from coldlane.warehouse.dimensions import DEFAULT_KEY, join_dimension

# Sentinel dates for contracts with no start or end date.
OPEN_START = date(1900, 1, 1)
OPEN_END = date(9999, 12, 31)

# Sales fact columns taken directly from the line. The rest are derived using master data.
LINE_COLUMNS = (
    *LINE_KEY,
    "customer_id",
    "ship_date",
    "qty",
    "actual_fob",
    "revenue",
    "batch_id",
)

# Sales fact columns required by the customer metrics and the exception log.
CUSTOMER_FIGURE_COLUMNS = (
    "line_key sales_id load_id customer_key customer_id customer_hq_id status_code ship_date qty"
    " revenue total_variance no_match negative_variance batch_id"
).split()

_SHEET_JOIN_KEYS = [HQ_COMMODITY.party, HQ_COMMODITY.product]


def build_freight_fact(staged_loads: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Build the freight fact table, with one row per clean load."""
    clean_loads = staged_loads.filter("is_clean = 1")
    return join_dimension(clean_loads, dim_carrier, "carrier_id", "carrier_key").select(
        "load_id",
        "carrier_key",
        "carrier_id",
        *named_columns(load_date_key=date_key("load_date")),
        "load_date",
        "warehouse",
        "delivery_mode",
        "mode_clean",
        "freight_status",
        "charged",
        "cost",
        "margin",
        "margin_pct",
        "pallets",
        "band",
        "negative_margin",
        "underutilized",
        "overfilled",
        "unknown_mode",
        "batch_id",
    )


def freight_fact_with_suspects(
    staged_loads: DataFrame, dim_carrier: DataFrame
) -> DataFrame:
    """Return both clean and unbilled loads, for coverage rather than margin reporting."""
    eligible_loads = staged_loads.filter(
        "dedup_rank = 1 AND (is_clean = 1 OR charge_suspect = 1)"
    )
    return join_dimension(
        eligible_loads, dim_carrier, "carrier_id", "carrier_key"
    ).select(
        "load_id",
        "carrier_key",
        "carrier_id",
        *named_columns(load_date_key=date_key("load_date")),
        "warehouse",
        "charged",
        "cost",
        "margin",
        "pallets",
        "band",
        "charge_suspect",
        *flag_columns(carrier_not_in_dim=f"carrier_key = {DEFAULT_KEY}"),
        "is_clean",
    )


def build_contract_fact(
    staged_prices: DataFrame, dim_customer: DataFrame, dim_commodity: DataFrame
) -> DataFrame:
    """Build the contract fact table, with one open-ended price per HQ and commodity.

    An HQ gets the default key unless it also has its own account in the customer master.
    """
    hq_accounts = dim_customer.select(
        *named_columns(customer_hq_id="customer_id", customer_hq_key="customer_key")
    )
    prices = staged_prices.filter("is_clean = 1")
    prices = join_dimension(prices, hq_accounts, "customer_hq_id", "customer_hq_key")
    return join_dimension(
        prices, dim_commodity, "commodity_id", "commodity_key"
    ).select(
        "contract_price_key",
        *_SHEET_JOIN_KEYS,
        *named_columns(customer_key=f"{DEFAULT_KEY}L"),
        "customer_hq_key",
        *named_columns(product_key=f"{DEFAULT_KEY}L"),
        "commodity_key",
        *named_columns(
            effective_date_key=date_key(date_literal(OPEN_START)),
            expiration_date_key=date_key(date_literal(OPEN_END)),
        ),
        "contract_fob",
        "contract_type",
        *named_columns(match_tier=f"'{HQ_COMMODITY.label}'", date_status="'Active'"),
        *flag_columns(commodity_not_in_dim=f"commodity_key = {DEFAULT_KEY}"),
        "batch_id",
    )


def produce_lines(clean_lines: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Return clean lines that count as sales, excluding non-produce such as fees and packaging."""
    produce, _ = split_produce(clean_lines, staged_products)
    return produce.select(*LINE_COLUMNS)


def split_produce(
    lines: DataFrame, staged_products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (produce, non-produce), treating unlisted items as produce.

    Item ID matching ignores case and padding.
    """
    item_code_columns = named_columns(item_code=normalize_code("item_id"))
    non_produce_codes = (
        staged_products.filter("non_produce = 1").select(*item_code_columns).distinct()
    )
    normalized_lines = lines.select("*", *item_code_columns)
    return anti_join(normalized_lines, non_produce_codes, "item_code"), semi_join(
        normalized_lines, non_produce_codes, "item_code"
    )


def with_customer(lines: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Add HQ and status, using the customer master rather than the order as the source of truth."""
    deduplicated = staged_customers.filter("dedup_rank = 1")
    customers = deduplicated.select(
        "customer_id", "customer_hq_id", *named_columns(status_code="customer_status")
    )
    return lookup(lines, customers, "customer_id")


def with_commodity(lines: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Add each item's commodity ID from the product master."""
    deduplicated = staged_products.filter("dedup_rank = 1")
    return lookup(lines, deduplicated.select("item_id", "commodity_id"), "item_id")


def with_dimension_keys(
    lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Add surrogate keys plus the columns from :func:`with_customer` and :func:`with_commodity`."""
    lines = join_dimension(
        lines,
        dim_customer,
        "customer_id",
        "customer_key",
        "customer_hq_id",
        "status_code",
    )
    return join_dimension(lines, dim_product, "item_id", "product_key", "commodity_id")


def with_sheet_price(lines: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Add the contract sheet price for each line's HQ and commodity, or null if unmatched."""
    prices = staged_prices.filter("is_clean = 1").select(
        *_SHEET_JOIN_KEYS, "contract_price_key", "contract_fob"
    )
    tier_expr = f"IF(contract_fob IS NULL, '{NO_MATCH}', '{HQ_COMMODITY.label}')"
    return lookup(lines, prices, _SHEET_JOIN_KEYS).select(
        "*", *named_columns(match_tier=tier_expr)
    )


def with_measures(lines: DataFrame) -> DataFrame:
    """Add variance measures and other derived columns to lines joined to contract prices."""
    variance = total_variance("actual_fob", "contract_fob", "qty")
    return lines.select(
        "*",
        *named_columns(
            line_key=composite_key(*LINE_KEY),
            ship_date_key=date_key("ship_date"),
            variance_per_case="actual_fob - contract_fob",
            total_variance=variance,
            excess_sales_profit=variance,
        ),
        *flag_columns(
            no_match="contract_fob IS NULL",
            negative_variance="actual_fob < contract_fob",
        ),
    )


def build_sales_fact(lines: DataFrame) -> DataFrame:
    """Build the sales fact table, with one row per produce line.

    ``lines`` must already include the dimension keys and contract price columns.
    """
    return with_measures(lines).select(
        "line_key",
        *LINE_KEY,
        "customer_key",
        "customer_id",
        "customer_hq_id",
        "status_code",
        "product_key",
        "commodity_id",
        "ship_date_key",
        "ship_date",
        "qty",
        "actual_fob",
        "revenue",
        "contract_price_key",
        "contract_fob",
        "match_tier",
        "variance_per_case",
        "total_variance",
        "excess_sales_profit",
        "no_match",
        "negative_variance",
        "batch_id",
    )
