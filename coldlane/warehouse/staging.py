"""Staging: type the input rows, rank repeated keys and flag what is wrong with each row.

No row is dropped here. Later layers choose rows by ``is_clean`` and ``dedup_rank``, and the
exception log reports the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, desc_nulls_last, trim

from coldlane.functions import freight
from coldlane.functions.columns import (
    all_not_null,
    columns_except,
    flag_columns,
    is_null_or_not_in,
    named_columns,
    true_first,
)
from coldlane.functions.decimals import AMOUNT, FREIGHT, PRICE, WEIGHT, safe_divide
from coldlane.functions.parsing import (
    normalize_code,
    parse_date,
    parse_timestamp_date,
    parse_money,
    parse_number,
)
from coldlane.functions.sales import LINE_KEY, composite_key
from coldlane.functions.statuses import MASTER_STATUS_CODES, PROGRAM_CODES
from coldlane.operators.duplicates import (
    with_duplicate_rank,
    with_sparse_duplicate_rank,
    filter_unique_keys,
)
from coldlane.operators.groups import with_group_totals
from coldlane.operators.joins import lookup, union_all
from coldlane.operators.sizing import repartition_if_small, get_shuffle_partitions

UNITS_OF_MEASURE = ("CASE", "LB", "EACH", "BOX", "PALLET")

_MAX_LISTINGS_PER_ITEM = 8
_REQUIRED_LINE_COLUMNS = (
    "load_id",
    "customer_id",
    "hq_name",
    "item_id",
    "ship_date",
    "actual_fob",
)
_IS_USABLE_LINE = f"qty > 0 AND {all_not_null('sales_id', *_REQUIRED_LINE_COLUMNS)}"


def parse_sales_lines_with_revenue(order_lines: DataFrame) -> DataFrame:
    """Parse each line's ship date and realized price, and compute its revenue.

    Uses the adjusted price if it can be parsed, falling back to the order price. Revenue is null
    for returns and zero-quantity lines.
    """
    return _with_revenue(_parse_sales_lines(order_lines))


def stage_sales_lines(order_lines: DataFrame) -> DataFrame:
    """Return all sales lines with data quality flags.

    Duplicates of an (order, load, item) key cannot be resolved, so none of them is marked clean.
    """
    lines = repartition_if_small(order_lines, LINE_KEY)
    complete_first = true_first(
        "qty > 0 AND actual_fob IS NOT NULL AND ship_date IS NOT NULL"
    )
    dedup_order = [complete_first, asc_nulls_last("batch_id")]
    ranked = with_sparse_duplicate_rank(
        lines, LINE_KEY, dedup_order, parse=_parse_sales_lines
    )
    missing_flags = {
        f"missing_{name}": f"{name} IS NULL"
        for name in (*_REQUIRED_LINE_COLUMNS, "revenue")
    }
    return _with_revenue(ranked).select(
        *named_columns(line_key=composite_key(*LINE_KEY)),
        *columns_except(ranked, "duplicate_count", "dedup_rank", "batch_id"),
        "revenue",
        "duplicate_count",
        "dedup_rank",
        *flag_columns(
            duplicate_key="duplicate_count > 1",
            invalid_quantity="qty IS NULL OR qty <= 0",
            **missing_flags,
            negative_revenue="revenue < 0",
            invalid_status=is_null_or_not_in(
                "upper(trim(customer_program_status))", PROGRAM_CODES
            ),
            is_clean=f"duplicate_count = 1 AND {_IS_USABLE_LINE}",
        ),
        "batch_id",
    )


def clean_sales_lines(order_lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`stage_sales_lines` marks clean, without ranking duplicates."""
    keyed = repartition_if_small(order_lines.filter(all_not_null(*LINE_KEY)), LINE_KEY)
    # Unusable lines still count as duplicates, so drop them only after the uniqueness check.
    flagged = _parse_sales_lines(keyed).select(
        "*", *named_columns(is_usable=_IS_USABLE_LINE)
    )
    unique = filter_unique_keys(flagged, LINE_KEY)
    return _with_revenue(unique.filter("is_usable").drop("is_usable"))


def usable_sales_lines(order_lines: DataFrame) -> DataFrame:
    """Return valid lines without checking for duplicate keys. Stateless, so safe for streaming."""
    return _with_revenue(_parse_sales_lines(order_lines).filter(_IS_USABLE_LINE))


def _parse_sales_lines(order_lines: DataFrame) -> DataFrame:
    return order_lines.select(
        *LINE_KEY,
        *named_columns(customer_id="ship_to"),
        "hq_name",
        "customer_program_status",
        "mode_of_delivery",
        *named_columns(ship_date=parse_timestamp_date("check_out")),
        "qty",
        "price",
        *named_columns(
            actual_fob=coalesce(parse_number("fob_post_adj", PRICE), "price")
        ),
        "batch_id",
    )


def _with_revenue(lines: DataFrame) -> DataFrame:
    revenue = f"IF(qty > 0, CAST(actual_fob * qty AS {AMOUNT}), NULL)"
    return lines.select("*", *named_columns(revenue=revenue))


def parse_loads(freight_loads: DataFrame) -> DataFrame:
    """Parse each load's date and monetary amounts."""
    return freight_loads.select(
        "load_id",
        *named_columns(carrier_id="carrier_name"),
        "warehouse",
        *named_columns(
            load_date=parse_date("ship_date"),
            charged=parse_money("load_shipping_charged", FREIGHT),
            cost=parse_money("load_shipping_cost", FREIGHT),
            pallets="load_pallets",
        ),
        "batch_id",
    )


def load_modes(order_lines: DataFrame) -> DataFrame:
    """Return the highest delivery mode priority among each load's order lines."""
    return (
        order_lines.filter("load_id IS NOT NULL")
        .groupBy("load_id")
        .agg(
            *named_columns(
                mode_strength=F.max(freight.delivery_mode_priority("mode_of_delivery"))
            )
        )
    )


def classify_loads(loads: DataFrame, modes: DataFrame) -> DataFrame:
    """Add delivery mode, billing status, margin and truck utilization to parsed loads.

    The freight export has no delivery mode, so it is derived from the sales lines. Margin is null
    if freight was not billed or the customer picked up the load.
    """
    with_mode = lookup(loads, modes, "load_id").select(
        *loads.columns,
        *named_columns(delivery_mode=freight.delivery_mode("mode_strength")),
    )
    has_margin = "charged > 0 AND delivery_mode IS DISTINCT FROM 'PUP'"
    margin = f"IF({has_margin}, CAST(charged - cost AS {FREIGHT}), NULL)"
    return with_mode.select(
        *columns_except(with_mode, "batch_id"),
        *named_columns(
            mode_clean="CASE delivery_mode WHEN 'DLV' THEN 'Delivered' WHEN 'PUP' THEN 'FOB'"
            " ELSE 'Unknown' END",
            freight_status=freight.freight_status("delivery_mode", "charged"),
            margin=margin,
            margin_pct=safe_divide(margin, "charged"),
            fill_rate=safe_divide("pallets", str(freight.TRUCK_PALLET_CAPACITY)),
            band=freight.utilization_band("pallets"),
        ),
        "batch_id",
    )


def stage_loads(loads: DataFrame, modes: DataFrame) -> DataFrame:
    """Return all parsed loads with their classification and data quality flags.

    Loads with a duplicate key are never marked clean, nor are unbilled loads other than pickups.
    """
    tie_breakers = (
        "batch_id",
        "carrier_id",
        "load_date",
        "cost",
        "pallets",
        "warehouse",
    )
    dedup_order = [
        true_first(all_not_null("charged", "cost", "pallets")),
        desc_nulls_last("charged"),
        *map(asc_nulls_last, tie_breakers),
    ]
    classified = classify_loads(
        with_duplicate_rank(loads, ["load_id"], dedup_order), modes
    )

    is_unbilled = "coalesce(charged, 0) = 0 AND delivery_mode IS DISTINCT FROM 'PUP'"
    is_complete = all_not_null("load_id", "carrier_id", "load_date", "cost", "pallets")
    return classified.select(
        *columns_except(classified, "duplicate_count", "dedup_rank", "batch_id"),
        "duplicate_count",
        "dedup_rank",
        *flag_columns(
            duplicate_key="duplicate_count > 1",
            missing_carrier="carrier_id IS NULL",
            missing_date="load_date IS NULL",
            missing_cost="cost IS NULL",
            unknown_mode="delivery_mode IS NULL",
            charge_suspect=is_unbilled,
            missing_pallets="coalesce(pallets, 0) = 0",
            overfilled=f"pallets > {freight.TRUCK_PALLET_CAPACITY}",
            underutilized="band = 'Underutilized'",
            negative_margin="margin < 0",
            is_clean=f"{is_complete} AND duplicate_count = 1 AND NOT ({is_unbilled})",
        ),
        "batch_id",
    )


def stage_contract_prices(
    contract_prices: DataFrame, code_translations: DataFrame
) -> DataFrame:
    """Stage the contract price sheet, mapping HQ codes and commodity names to canonical IDs.

    Unlike sales lines, duplicate prices are still usable: the earliest row with a price stays clean.
    """
    translated = _translate(contract_prices, code_translations, "HQ", "customer_hq")
    parsed = _translate(translated, code_translations, "COMMODITY", "commodity").select(
        "customer_hq_id",
        "commodity_id",
        "customer_hq",
        "commodity",
        *named_columns(
            contract_fob=parse_money("contract_fob", PRICE),
            contract_type=normalize_code("customer_program_status"),
        ),
        "batch_id",
    )
    key_columns = ["customer_hq_id", "commodity_id"]
    dedup_order = [
        true_first("contract_fob IS NOT NULL"),
        *map(asc_nulls_last, ("batch_id", "contract_fob", "contract_type")),
    ]
    ranked = with_duplicate_rank(parsed, key_columns, dedup_order)
    return with_group_totals(ranked, ["customer_hq_id"], scope_count="count(*)").select(
        *named_columns(contract_price_key=composite_key(*key_columns)),
        *columns_except(parsed, "batch_id"),
        "duplicate_count",
        "scope_count",
        "dedup_rank",
        *flag_columns(
            unmapped_hq="customer_hq IS NOT NULL AND customer_hq_id IS NULL",
            unmapped_commodity="commodity IS NOT NULL AND commodity_id IS NULL",
            duplicate_key="duplicate_count > 1",
            missing_price="contract_fob IS NULL",
            invalid_type=is_null_or_not_in("contract_type", PROGRAM_CODES),
            open_market="contract_type = 'OPEN MARKET'",
            is_clean=f"dedup_rank = 1 AND {all_not_null(*key_columns, 'contract_fob')}"
            " AND contract_type IS DISTINCT FROM 'OPEN MARKET'",
        ),
        "batch_id",
    )


def _translate(
    df: DataFrame, code_translations: DataFrame, code_kind: str, column: str
) -> DataFrame:
    """Add ``<column>_id`` by looking up the canonical ID for the column's normalized value."""
    id_mapping = code_translations.filter(f"code_kind = '{code_kind}'").select(
        "source_text", *named_columns(**{f"{column}_id": "canonical_name"})
    )
    with_join_key = df.withColumn("source_text", normalize_code(column))
    return lookup(with_join_key, id_mapping, "source_text").drop("source_text")


def stage_products(
    product_master: DataFrame,
    commodity_mapping: DataFrame,
    non_produce_items: DataFrame,
) -> DataFrame:
    """Stage the product master with each item's commodity and non-produce flag.

    Both lookup tables are maintained manually, so item IDs match regardless of case and padding.
    An item listed twice in either table is staged twice and flagged as a duplicate to be fixed.
    """
    join_key = named_columns(item_code=normalize_code("item_id"))
    commodity_id_expr = (
        "IF(upper(trim(commodity_id)) = 'UNKNOWN', NULL, trim(commodity_id))"
    )
    commodities = commodity_mapping.select(
        *join_key, *named_columns(commodity_id=commodity_id_expr)
    )
    exclusions = non_produce_items.select(*join_key, *named_columns(excluded="true"))
    products = product_master.drop("commodity_id").select("*", *join_key)
    has_high_fanout = _has_high_join_fanout(commodities, exclusions)
    if has_high_fanout:
        products = products.repartition(get_shuffle_partitions(products))
    parsed = lookup(
        lookup(products, commodities, "item_code"), exclusions, "item_code"
    ).select(
        "item_id",
        "commodity_id",
        *named_columns(item_description="trim(item_description)"),
        "item_category",
        "pack_size",
        *named_columns(unit_of_measure=normalize_code("unit_of_measure")),
        "organic_conventional_flag",
        "active_flag",
        *named_columns(weight_per_case=parse_number("weight_per_case", WEIGHT)),
        "batch_id",
        *flag_columns(non_produce="excluded"),
    )
    dedup_order = [
        true_first("commodity_id IS NOT NULL"),
        true_first("active_flag = 'Y'"),
        asc_nulls_last("batch_id"),
    ]
    return with_duplicate_rank(
        parsed, ["item_id"], dedup_order, has_high_fanout
    ).select(
        *columns_except(parsed, "non_produce"),
        "duplicate_count",
        "dedup_rank",
        *flag_columns(duplicate_key="duplicate_count > 1"),
        "non_produce",
        *flag_columns(
            missing_commodity="commodity_id IS NULL",
            missing_organic_flag="organic_conventional_flag IS NULL",
            missing_weight="weight_per_case IS NULL",
            missing_description="coalesce(item_description, '') = ''",
            unexpected_uom=is_null_or_not_in("unit_of_measure", UNITS_OF_MEASURE),
            inactive="coalesce(active_flag, 'N') = 'N'",
            is_clean="item_id IS NOT NULL AND duplicate_count = 1 AND non_produce = 0"
            " AND commodity_id IS NOT NULL AND item_description <> ''",
        ),
    )


def _has_high_join_fanout(*lookup_tables: DataFrame) -> bool:
    """Return whether duplicate lookup keys could fan a small master table out into a large one."""
    item_codes = union_all(df.select("item_code").dropna() for df in lookup_tables)
    return (
        not item_codes.groupBy("item_code")
        .count()
        .filter(f"count > {_MAX_LISTINGS_PER_ITEM}")
        .isEmpty()
    )


def stage_customers(
    customer_reference: DataFrame, accept_spaced_open_market: bool = False
) -> DataFrame:
    """Stage the customer master with trimmed names and normalized statuses.

    Duplicates are ranked with active records first, then those with an HQ, then by earliest batch.
    """
    normalized = customer_reference.withColumns(
        {
            "customer_name": trim("customer_name"),
            "customer_hq_name": trim("customer_hq_name"),
            "customer_status": normalize_code("customer_status"),
        }
    )
    if accept_spaced_open_market:
        normalized = normalized.replace("OPEN MARKET", "OPENMARKET", "customer_status")
    dedup_order = [
        true_first("active_flag = 'Y'"),
        true_first("customer_hq_id IS NOT NULL"),
        asc_nulls_last("batch_id"),
    ]
    invalid_status = is_null_or_not_in("customer_status", MASTER_STATUS_CODES)
    return with_duplicate_rank(normalized, ["customer_id"], dedup_order).select(
        *normalized.columns,
        "duplicate_count",
        "dedup_rank",
        *flag_columns(
            duplicate_key="duplicate_count > 1",
            missing_name="coalesce(customer_name, '') = ''",
            missing_hq="customer_hq_id IS NULL",
            missing_status_key="customer_status_key IS NULL",
            invalid_status=invalid_status,
            inactive="coalesce(active_flag, 'N') = 'N'",
            contract_without_hq="customer_status = 'CONTRACT' AND customer_hq_id IS NULL",
            is_clean="customer_id IS NOT NULL AND duplicate_count = 1 AND customer_name <> ''"
            f" AND NOT ({invalid_status})",
        ),
    )
