"""Stage effective-dated price rules and maintain the contract book of unexpired rules."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from coldlane.functions.columns import flag_columns, named_columns, true_first
from coldlane.functions.dates import date_key, date_literal
from coldlane.functions.decimals import PRICE
from coldlane.functions.parsing import normalize_code, parse_date, parse_number
from coldlane.functions.sales import TIERS
from coldlane.operators.duplicates import with_duplicate_rank
from coldlane.operators.joins import union_all
from coldlane.operators.lineage import materialize_if_large
from coldlane.sources.store import TableStore
from coldlane.warehouse.dimensions import DEFAULT_KEY, join_dimension
from coldlane.warehouse.exceptions import (
    exception_literal_columns,
    find_unknown_shipto_lines,
)
from coldlane.warehouse.facts import OPEN_END, OPEN_START
from coldlane.warehouse.model import Warehouse

SCOPE_COLUMNS = ("customer_id", "customer_hq_id", "item_id", "commodity_id")

CONTRACT_FACT_TABLE = "fact_dated_contract"
EXPIRED_TABLE = "audit_expired_contract"


def stage_rules(dated_contracts: DataFrame) -> DataFrame:
    """Parse each rule and add its scope tier, deduplication rank and data quality flags.

    A null date makes the validity period open-ended on that side, while an unparseable date
    invalidates the rule. The source status is often stale, so only the dates determine when a rule
    applies.
    """
    parsed = dated_contracts.select(
        "contract_price_key",
        *SCOPE_COLUMNS,
        *named_columns(
            contract_fob=parse_number("contract_fob_price", PRICE),
            effective_date=parse_date(f"coalesce(effective_date, '{OPEN_START}')"),
            expiration_date=parse_date(f"coalesce(expiration_date, '{OPEN_END}')"),
            contract_type=normalize_code("contract_type"),
        ),
        "batch_id",
    )
    dedup_order = [true_first("contract_fob IS NOT NULL"), asc_nulls_last("batch_id")]
    tier_cases = " ".join(
        f"WHEN {tier.party} IS NOT NULL AND {tier.product} IS NOT NULL THEN '{tier.label}'"
        for tier in TIERS
    )
    ranked = with_duplicate_rank(parsed, ["contract_price_key"], dedup_order).select(
        *parsed.columns,
        *named_columns(scope_tier=f"CASE {tier_cases} ELSE 'Unclassified' END"),
        "dedup_rank",
    )
    return ranked.select(
        "*",
        *flag_columns(
            inverted_dates="effective_date > expiration_date",
            is_clean="dedup_rank = 1 AND contract_price_key IS NOT NULL AND contract_fob >= 0"
            " AND effective_date <= expiration_date AND scope_tier <> 'Unclassified'"
            " AND contract_type IS DISTINCT FROM 'OPEN MARKET'",
        ),
    )


def build_contract_book(
    staged_rules: DataFrame, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Return the clean rules with their dimension keys and their status on ``as_of``.

    The status is ``Expired``, ``Active`` or ``Future``.
    """
    rules = staged_rules.filter("is_clean = 1")
    customers, products, commodities = warehouse.get_all(
        "dim_customer", "product_keys", "dim_commodity"
    )
    rules = join_dimension(rules, customers, "customer_id", "customer_key")
    rules = join_dimension(rules, products, "item_id", "product_key")
    rules = join_dimension(rules, commodities, "commodity_id", "commodity_key")
    as_of_expr = date_literal(as_of)
    return rules.select(
        "contract_price_key",
        "scope_tier",
        "customer_hq_id",
        "customer_key",
        "product_key",
        "commodity_key",
        *named_columns(
            effective_date_key=date_key("effective_date"),
            expiration_date_key=date_key("expiration_date"),
        ),
        "contract_fob",
        *named_columns(
            date_status=f"CASE WHEN expiration_date < {as_of_expr} THEN 'Expired'"
            f" WHEN effective_date > {as_of_expr} THEN 'Future' ELSE 'Active' END"
        ),
        *flag_columns(
            customer_not_in_dim=f"customer_id IS NOT NULL AND customer_key = {DEFAULT_KEY}",
            product_not_in_dim=f"item_id IS NOT NULL AND product_key = {DEFAULT_KEY}",
            commodity_not_in_dim=f"commodity_id IS NOT NULL AND commodity_key = {DEFAULT_KEY}",
        ),
    )


def store_contract_book(contracts: DataFrame, store: TableStore) -> DataFrame:
    """Write active and future rules to the contract fact, and expired rules to the audit table."""
    contracts = materialize_if_large(contracts)
    store.write(EXPIRED_TABLE, contracts.filter("date_status = 'Expired'"))
    return store.write(
        CONTRACT_FACT_TABLE, contracts.filter("date_status <> 'Expired'")
    )


def find_location_and_term_exceptions(
    order_lines: DataFrame, shipto_reference: DataFrame, staged_rules: DataFrame
) -> DataFrame:
    """Return exceptions for lines with an unknown ship-to and rules that end before they start."""
    unmatched_lines = find_unknown_shipto_lines(
        order_lines, shipto_reference, "ship_to_id"
    ).select(
        *exception_literal_columns("MISSING_SHIPTO_MAPPING", "owner_domain"),
        *named_columns(entity_id="ship_to", transaction_context="sales_id"),
        "batch_id",
    )
    inverted_rules = staged_rules.filter("inverted_dates = 1").select(
        *exception_literal_columns("INVERTED_CONTRACT_DATE", "owner_domain"),
        *named_columns(entity_id="contract_price_key"),
        "batch_id",
    )
    return union_all([unmatched_lines, inverted_rules])
