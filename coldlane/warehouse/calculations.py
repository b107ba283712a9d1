"""Monthly fact table aggregates and freight allocation to customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions.columns import named_columns, sum_columns
from coldlane.functions.dates import (
    FISCAL_START_MONTH,
    MONTH_COLUMNS,
    fiscal_columns,
    in_calendar,
    calendar_month_columns,
)
from coldlane.functions.decimals import CASES_TOTAL, PALLETS_TOTAL, safe_divide
from coldlane.functions.freight import (
    TRUCK_PALLET_CAPACITY,
    band_counts,
    pallet_shortfall,
)
from coldlane.functions.statuses import status_label
from coldlane.operators.groups import with_group_totals
from coldlane.operators.lineage import materialize_if_large
from coldlane.warehouse.dimensions import DEFAULT_KEY

CARRIER_COLUMNS = ("carrier_key", "carrier_id")
CUSTOMER_COLUMNS = ("customer_key", "customer_id", "customer_hq_id", "status_code")
LOAD_COUNT_COLUMNS = (
    "load_count",
    "full_loads",
    "partial_loads",
    "underutilized_loads",
)


def sales_measures() -> list[Column]:
    """Return the aggregate expressions shared by most sales fact summaries."""
    return [
        *named_columns(line_count="count(*)", cases="sum(qty)"),
        *sum_columns("revenue", "total_variance"),
    ]


def filter_reportable_sales(sales: DataFrame, *required_keys: str) -> DataFrame:
    """Filter to sales in the calendar range whose ``required_keys`` are all non-default."""
    key_predicate = " AND ".join(f"{key} <> {DEFAULT_KEY}" for key in required_keys)
    return sales.filter(in_calendar("ship_date")).filter(key_predicate)


def _exception_line_counts() -> list[Column]:
    return named_columns(
        negative_variance_lines="sum(negative_variance)", no_match_lines="sum(no_match)"
    )


def build_freight_summary(
    loads: DataFrame,
    fiscal_start_month: int = FISCAL_START_MONTH,
    carrier: Sequence[str] = CARRIER_COLUMNS,
) -> DataFrame:
    """Aggregate clean loads into load counts, pallets and freight amounts by carrier and month.

    Pickups have a cost but no margin, so ``margin`` is not ``charged`` minus ``cost``.
    """
    monthly_totals = (
        loads.filter(in_calendar("load_date"))
        .groupBy(*carrier, *calendar_month_columns("load_date"))
        .agg(
            *named_columns(
                load_count="count(*)", negative_margin_loads="sum(negative_margin)"
            ),
            *band_counts(),
            *sum_columns("pallets", "charged", "cost", "margin"),
        )
    )
    return monthly_totals.select(
        *carrier,
        *MONTH_COLUMNS,
        *fiscal_columns(fiscal_start_month),
        *LOAD_COUNT_COLUMNS,
        "negative_margin_loads",
        "pallets",
        *named_columns(
            avg_pallets=safe_divide("pallets", "load_count"),
            utilization_rate=safe_divide("full_loads + partial_loads", "load_count"),
        ),
        "charged",
        "cost",
        "margin",
        *named_columns(margin_pct=safe_divide("margin", "charged")),
    )


def build_load_utilization(loads: DataFrame) -> DataFrame:
    """Compute truck capacity utilization by carrier and month."""
    monthly_totals = (
        loads.filter(in_calendar("load_date"))
        .groupBy(*CARRIER_COLUMNS, *calendar_month_columns("load_date"))
        .agg(
            *band_counts(),
            *sum_columns("pallets"),
            *named_columns(
                load_count="count(*)",
                fewest_pallets="min(pallets)",
                most_pallets="max(pallets)",
                pallet_shortfall=F.sum(pallet_shortfall("pallets")).cast(PALLETS_TOTAL),
            ),
        )
    )
    return monthly_totals.select(
        *CARRIER_COLUMNS,
        *MONTH_COLUMNS,
        *LOAD_COUNT_COLUMNS,
        "pallets",
        *named_columns(avg_pallets=safe_divide("pallets", "load_count")),
        "pallet_shortfall",
        *named_columns(
            avg_fill_rate=safe_divide(
                "pallets", f"load_count * {TRUCK_PALLET_CAPACITY}"
            ),
            min_fill_rate=safe_divide("fewest_pallets", str(TRUCK_PALLET_CAPACITY)),
            max_fill_rate=safe_divide("most_pallets", str(TRUCK_PALLET_CAPACITY)),
            underutilization_rate=safe_divide("underutilized_loads", "load_count"),
            utilization_rate=safe_divide("full_loads + partial_loads", "load_count"),
        ),
    )


def build_variance_summary(sales: DataFrame) -> DataFrame:
    """Aggregate volume, weighted prices and variance by known customer, known product and month.

    Contract metrics are averaged over matched cases, so lines without a contract do not dilute them.
    """
    grain = [*CUSTOMER_COLUMNS, "product_key", "item_id"]
    monthly_totals = (
        filter_reportable_sales(sales, "customer_key", "product_key")
        .groupBy(*grain, *calendar_month_columns("ship_date"))
        .agg(
            *sales_measures(),
            *_exception_line_counts(),
            *named_columns(
                matched_cases="sum(IF(no_match = 0, qty, 0))",
                contract_value="sum(contract_fob * qty)",
            ),
        )
    )
    return monthly_totals.select(
        *grain,
        *MONTH_COLUMNS,
        "line_count",
        *named_columns(matched_lines="line_count - no_match_lines"),
        "no_match_lines",
        "negative_variance_lines",
        "cases",
        "revenue",
        "matched_cases",
        *named_columns(
            avg_actual_fob=safe_divide("revenue", "cases"),
            avg_contract_fob=safe_divide("contract_value", "matched_cases"),
        ),
        "total_variance",
        *named_columns(
            variance_per_case=safe_divide("total_variance", "matched_cases")
        ),
    )


def freight_allocation(sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Allocate each load's freight margin and charge to customers in proportion to their cases."""
    shipments = _allocate_freight_to_shipments(sales, loads)
    return shipments.filter("has_freight").select(
        "load_id",
        "customer_id",
        *MONTH_COLUMNS,
        *named_columns(
            customer_cases="cases", load_cases=f"CAST(load_cases AS {CASES_TOTAL})"
        ),
        "case_share",
        "allocated_margin",
        "allocated_charged",
    )


def customer_sales(sales: DataFrame) -> DataFrame:
    """Compute the sales totals of :func:`build_customer_performance` without allocating freight."""
    return (
        filter_reportable_sales(sales, "customer_key")
        .groupBy("customer_key", *calendar_month_columns("ship_date"))
        .agg(*sales_measures(), *_exception_line_counts())
    )


def build_customer_performance(sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Aggregate revenue, price variance and allocated freight by known customer and month."""
    monthly_totals = (
        _allocate_freight_to_shipments(sales, loads)
        .groupBy(*CUSTOMER_COLUMNS, *MONTH_COLUMNS)
        .agg(
            *named_columns(load_count="count(*)"),
            *sum_columns("line_count", "negative_variance_lines", "no_match_lines"),
            *sum_columns(
                "revenue", "total_variance", "allocated_margin", "allocated_charged"
            ),
            *sum_columns("cases", cast=CASES_TOTAL),
        )
    )
    return monthly_totals.select(
        *CUSTOMER_COLUMNS,
        *named_columns(status_label=status_label("status_code")),
        *MONTH_COLUMNS,
        "line_count",
        "load_count",
        "negative_variance_lines",
        "no_match_lines",
        "cases",
        "revenue",
        "total_variance",
        *named_columns(variance_per_case=safe_divide("total_variance", "cases")),
        "allocated_margin",
        "allocated_charged",
        *named_columns(
            allocated_margin_pct=safe_divide("allocated_margin", "allocated_charged"),
            combined_margin="coalesce(total_variance + allocated_margin,"
            " total_variance, allocated_margin)",
        ),
    )


def _allocate_freight_to_shipments(sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Aggregate sales by load, known customer and month, and allocate freight by share of cases.

    The sales fact is scanned once. Load totals include cases with unknown customers or mistyped
    years, so their share of the freight stays unallocated instead of shifting to other customers.
    """
    shipments = sales.groupBy(
        "load_id", *CUSTOMER_COLUMNS, *calendar_month_columns("ship_date")
    ).agg(*sales_measures(), *_exception_line_counts())
    freight = loads.select(
        "load_id", "margin", "charged", *named_columns(has_freight="true")
    )
    return (
        with_group_totals(
            materialize_if_large(shipments),
            ["load_id"],
            freight,
            load_cases="sum(cases)",
        )
        .filter(f"customer_key <> {DEFAULT_KEY}")
        .filter(in_calendar("make_date(calendar_year, calendar_month, 1)"))
        .withColumn("case_share", safe_divide("cases", "load_cases"))
        .selectExpr(
            "*",
            "margin * case_share AS allocated_margin",
            "charged * case_share AS allocated_charged",
        )
    )
