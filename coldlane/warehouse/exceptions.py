"""Exception reports for sales, loads and master records that require manual review."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from coldlane.functions.columns import named_columns, quoted
from coldlane.functions.dates import in_calendar
from coldlane.functions.decimals import AMOUNT
from coldlane.functions.freight import freight_loss_band
from coldlane.functions.sales import LINE_KEY, composite_key, pricing_loss_band
from coldlane.operators.joins import lookup, union_all, selective_semi_join, anti_join
from coldlane.operators.lineage import materialize
from coldlane.operators.sizing import is_small
from coldlane.warehouse.dimensions import DEFAULT_ID


class ExceptionKind(NamedTuple):
    """Severity, owner, description and resolution guidance for an exception type."""

    severity: str
    owner_domain: str
    exception_description: str
    resolution_guidance: str


EXCEPTION_KINDS = {
    "MISSING_CONTRACT_PRICING": ExceptionKind(
        "HIGH",
        "CONTRACT_MANAGEMENT",
        "A contract customer bought a commodity for which no price is agreed.",
        "Put a price for this HQ and commodity on the contract sheet, or correct the status.",
    ),
    "NEGATIVE_FOB_VARIANCE": ExceptionKind(
        "HIGH",
        "PRICING",
        "The line was sold for less per case than its contract price.",
        "Find out who agreed to the lower price; if nobody did, bill the rest.",
    ),
    "NEGATIVE_FREIGHT_MARGIN": ExceptionKind(
        "HIGH",
        "FREIGHT_OPERATIONS",
        "The carrier was paid more for the load than its customers were billed.",
        "Compare the carrier invoice with the quoted freight.",
    ),
    "MISSING_COMMODITY_MAPPING": ExceptionKind(
        "MEDIUM",
        "PRODUCT_MASTER",
        "The item belongs to no commodity.",
        "Give the item a commodity so that contracts can price it.",
    ),
    "MISSING_CUSTOMER_MAPPING": ExceptionKind(
        "HIGH",
        "CUSTOMER_MASTER",
        "Orders name an account that the customer master does not have.",
        "Open the account in the master, or fix its id on the order.",
    ),
    "MISSING_SHIPTO_MAPPING": ExceptionKind(
        "MEDIUM",
        "CUSTOMER_MASTER",
        "Orders go to a location that is not registered.",
        "Register the delivery location, or fix its id on the order.",
    ),
    "DUPLICATE_SALES_LINE_KEY": ExceptionKind(
        "HIGH",
        "DATA_OPERATIONS",
        "The same order, load and item came more than once.",
        "Keep one copy of the line at source; until then none counts.",
    ),
    "INVALID_QUANTITY": ExceptionKind(
        "HIGH",
        "DATA_OPERATIONS",
        "The line has no positive number of cases.",
        "Enter the cases that shipped, or book the line as a credit.",
    ),
    "MISSING_LOAD_ID": ExceptionKind(
        "HIGH",
        "DATA_OPERATIONS",
        "The line is on no load.",
        "Record which truck carried the line.",
    ),
    "DUPLICATE_LOAD_ID": ExceptionKind(
        "HIGH",
        "DATA_OPERATIONS",
        "The load was billed more than once.",
        "Keep one bill for the load at source; until then none counts.",
    ),
    "DUPLICATE_CONTRACT_KEY": ExceptionKind(
        "HIGH",
        "DATA_OPERATIONS",
        "The contract sheet prices one HQ and commodity more than once.",
        "Leave one price per HQ and commodity on the contract sheet.",
    ),
    "INVERTED_CONTRACT_DATE": ExceptionKind(
        "HIGH",
        "DATA_OPERATIONS",
        "The price rule ends before it starts.",
        "Correct the term so that it starts before it ends.",
    ),
}

# Columns of the persisted log that reviewers fill in when resolving an exception.
RESOLUTION_COLUMNS = {
    "resolution_note": "string",
    "resolved_at": "timestamp",
    "resolved_by": "string",
}


def exception_literal_columns(exception_type: str, *attributes: str) -> list[Column]:
    """Return literal columns for an exception type, its severity and any extra ``attributes``."""
    kind = EXCEPTION_KINDS[exception_type]
    literals = {name: lit(getattr(kind, name)) for name in ("severity", *attributes)}
    return named_columns(exception_type=lit(exception_type), **literals)


def lookup_kind_attribute(attribute: str) -> Column:
    """Look up an :class:`ExceptionKind` attribute by each row's ``exception_type``."""
    entries = ", ".join(
        f"{quoted(name)}, {quoted(getattr(kind, attribute))}"
        for name, kind in EXCEPTION_KINDS.items()
    )
    return expr(f"map({entries})[exception_type] AS {attribute}")


def line_exceptions(sales: DataFrame) -> DataFrame:
    """Return sales fact rows that have a pricing exception, with its type and severity.

    A missing contract price and a negative variance are mutually exclusive, so a single scan of
    the fact table finds both.
    """
    is_missing_price = expr("no_match = 1 AND status_code = 'CONTRACT'")
    is_below_contract = expr("negative_variance = 1") & in_calendar("ship_date")
    type_expr = "IF(no_match = 1, 'MISSING_CONTRACT_PRICING', 'NEGATIVE_FOB_VARIANCE')"
    classified = sales.filter(is_missing_price | is_below_contract).select(
        "*", *named_columns(exception_type=type_expr)
    )
    return classified.select("*", lookup_kind_attribute("severity"))


def _with_name(
    lines: DataFrame, staged_master: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    return lookup(
        lines,
        staged_master.filter("dedup_rank = 1").select(id_column, name_column),
        id_column,
    )


def find_missing_contract_pricing(
    lines: DataFrame, staged_customers: DataFrame
) -> DataFrame:
    """Filter :func:`line_exceptions` to contract customers' lines with no matching contract price."""
    unpriced_lines = lines.filter("no_match = 1")
    return _with_name(
        unpriced_lines, staged_customers, "customer_id", "customer_name"
    ).select(
        "exception_type",
        "severity",
        "line_key",
        *LINE_KEY,
        "customer_key",
        "customer_id",
        "customer_name",
        "customer_hq_id",
        "ship_date_key",
        "qty",
        "revenue",
        "actual_fob",
        "batch_id",
    )


def negative_variance(
    lines: DataFrame, staged_customers: DataFrame, staged_products: DataFrame
) -> DataFrame:
    """Filter :func:`line_exceptions` to lines sold below contract price, banded by loss amount."""
    losses = lines.filter("negative_variance = 1")
    losses = _with_name(losses, staged_customers, "customer_id", "customer_name")
    losses = _with_name(losses, staged_products, "item_id", "item_description")
    return losses.select(
        "exception_type",
        "severity",
        "line_key",
        *LINE_KEY,
        "customer_id",
        "customer_name",
        "status_code",
        "item_description",
        "ship_date",
        "qty",
        "revenue",
        "actual_fob",
        "contract_fob",
        "variance_per_case",
        "total_variance",
        *named_columns(impact_band=pricing_loss_band("total_variance")),
        "batch_id",
    )


def find_negative_freight_margin(loads: DataFrame) -> DataFrame:
    """Return clean loads whose cost exceeds the billed amount, banded by loss amount."""
    losses = loads.filter("negative_margin = 1").filter(in_calendar("load_date"))
    return losses.select(
        *exception_literal_columns("NEGATIVE_FREIGHT_MARGIN"),
        "load_id",
        "carrier_id",
        "warehouse",
        "load_date",
        "charged",
        "cost",
        "margin",
        "margin_pct",
        "pallets",
        "band",
        *named_columns(impact_band=freight_loss_band("margin")),
        "batch_id",
    )


def find_missing_mappings(
    staged_products: DataFrame, order_lines: DataFrame, staged_customers: DataFrame
) -> DataFrame:
    """Return items with no commodity and lines, clean or not, with no customer master record."""
    unmapped_items = staged_products.filter("missing_commodity = 1").select(
        *exception_literal_columns("MISSING_COMMODITY_MAPPING"),
        *named_columns(
            entity_id="item_id",
            entity_type="'ItemID'",
            entity_description="item_description",
            transaction_context="CAST(NULL AS STRING)",
        ),
        "batch_id",
    )
    unmapped_lines = find_unknown_shipto_lines(
        order_lines, staged_customers, "customer_id"
    ).select(
        *exception_literal_columns("MISSING_CUSTOMER_MAPPING"),
        *named_columns(
            entity_id="ship_to",
            entity_type="'CustomerID'",
            transaction_context="sales_id",
        ),
        "batch_id",
    )
    return union_all([unmapped_items, unmapped_lines])


def find_unknown_shipto_lines(
    order_lines: DataFrame, master: DataFrame, id_column: str
) -> DataFrame:
    """Return lines with a ship-to ID that is neither in ``master`` nor the default member's ID."""
    known_ids = master.select(*named_columns(ship_to=id_column)).distinct()
    lines_with_shipto = order_lines.filter(f"ship_to <> '{DEFAULT_ID}'")
    if is_small(known_ids):
        return anti_join(lines_with_shipto, known_ids, "ship_to")
    # Anti-join the distinct IDs first to avoid shuffling lines with a known ship-to.
    unknown_ids = materialize(
        anti_join(lines_with_shipto.select("ship_to").distinct(), known_ids, "ship_to")
    )
    return selective_semi_join(lines_with_shipto, unknown_ids, "ship_to")


def find_data_quality_violations(
    staged_lines: DataFrame, staged_loads: DataFrame, staged_prices: DataFrame
) -> DataFrame:
    """Return one row for each key or quantity rule that a staged row violates."""
    line_rules = {
        "DUPLICATE_SALES_LINE_KEY": "duplicate_key",
        "INVALID_QUANTITY": "invalid_quantity",
        "MISSING_LOAD_ID": "missing_load_id",
    }
    load_rules = {"DUPLICATE_LOAD_ID": "duplicate_key"}
    price_rules = {"DUPLICATE_CONTRACT_KEY": "duplicate_key"}
    line_detail = composite_key("coalesce(sales_id, '')", "load_id", "item_id")
    return union_all(
        [
            _flags_to_exceptions(
                staged_lines, line_rules, "SalesOrderLine", "sales_id", line_detail
            ),
            _flags_to_exceptions(staged_loads, load_rules, "LoadFreight", "load_id"),
            _flags_to_exceptions(
                staged_prices, price_rules, "ContractPricing", "contract_price_key"
            ),
        ]
    )


def _flags_to_exceptions(
    staged: DataFrame,
    flag_by_type: dict[str, str],
    entity_type: str,
    entity_id: str,
    entity_detail: Column | None = None,
) -> DataFrame:
    """Unpivot a staged table's flag columns into exception rows in a single scan."""
    stack_args = ", ".join(
        f"'{exception_type}', {flag}, {'duplicate_count' if flag == 'duplicate_key' else 'NULL'}"
        for exception_type, flag in flag_by_type.items()
    )
    return (
        staged.filter(" OR ".join(f"{flag} = 1" for flag in flag_by_type.values()))
        .selectExpr(
            "*",
            f"stack({len(flag_by_type)}, {stack_args}) AS (exception_type, broken, copies)",
        )
        .filter("broken = 1")
        .select(
            "exception_type",
            lookup_kind_attribute("severity"),
            *named_columns(
                entity_id=entity_id,
                entity_type=lit(entity_type),
                entity_detail=entity_id if entity_detail is None else entity_detail,
                duplicate_count="copies",
            ),
            "batch_id",
        )
    )


def sales_log_entries(lines: DataFrame) -> DataFrame:
    """Convert :func:`line_exceptions` to log entries, the only ones attributed to customers."""
    return _to_log_entries(
        lines,
        "IF(exception_type = 'MISSING_CONTRACT_PRICING', 'MCP-', 'NFV-'), line_key",
        primary=("sales_id", "'SalesOrderLine'"),
        secondary=("customer_id", "'Customer'"),
        impact="total_variance",
    )


def build_exception_log(
    sales_entries: DataFrame,
    freight_losses: DataFrame,
    missing_mappings: DataFrame,
    quality_violations: DataFrame,
) -> DataFrame:
    """Union all exceptions into the log schema, each marked open and assigned to its owner.

    Exception IDs are unique per issue, not per row: all lines for an unknown account share one ID.
    """
    entity_columns = ("entity_id", "entity_type")
    id_suffix = "exception_type, '-', entity_id"
    freight_entries = _to_log_entries(
        freight_losses,
        "'NFM-', load_id",
        primary=("load_id", "'Load'"),
        secondary=("carrier_id", "'Carrier'"),
        impact="margin",
    )
    mapping_entries = _to_log_entries(
        missing_mappings,
        f"'MAP-', {id_suffix}",
        entity_columns,
        ("transaction_context", "'Transaction'"),
    )
    quality_entries = _to_log_entries(
        quality_violations,
        f"'DQ-', {id_suffix}",
        entity_columns,
        ("entity_detail", "'SourceRecord'"),
    )
    return union_all([sales_entries, freight_entries, mapping_entries, quality_entries])


def _to_log_entries(
    exceptions: DataFrame,
    id_parts: str,
    primary: tuple[str, str],
    secondary: tuple[str, str],
    impact: str = "NULL",
) -> DataFrame:
    """Map exceptions to the log schema. Each entity is an (ID, type) pair of SQL expressions."""
    return exceptions.select(
        *named_columns(exception_id=f"concat_ws('', {id_parts})"),
        "exception_type",
        "severity",
        lookup_kind_attribute("owner_domain"),
        lookup_kind_attribute("resolution_guidance"),
        *named_columns(
            primary_id=primary[0],
            primary_type=primary[1],
            secondary_id=secondary[0],
            secondary_type=secondary[1],
            financial_impact=f"CAST({impact} AS {AMOUNT})",
            resolution_status="'OPEN'",
            **{
                name: f"CAST(NULL AS {dtype})"
                for name, dtype in RESOLUTION_COLUMNS.items()
            },
        ),
        "batch_id",
    )
