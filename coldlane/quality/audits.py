"""Cross-table audits for orphan keys, incomplete records, conflicting prices and missing data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from coldlane.functions.columns import columns_except, named_columns, sum_columns
from coldlane.functions.dates import in_calendar
from coldlane.operators.joins import lookup, union_all
from coldlane.warehouse.dimensions import DEFAULT_ID
from coldlane.warehouse.model import Warehouse


def find_orphan_keys(warehouse: Warehouse) -> DataFrame:
    """Return each ID or date with no match in the referenced table, along with its row count.

    Both sides of a check are counted in a single aggregation. Unlike a join, this never requires a
    task to hold all IDs from one side, and a skewed key is shuffled only once per task.
    """
    lines = warehouse.typed_lines
    products = warehouse.stg_product_master
    customers, items, commodities = map(
        warehouse.input, ("customer_reference", "product_master", "commodity_reference")
    )
    load_key_counts = _count_keys_on_both_sides(lines, warehouse.typed_loads, "load_id")
    orphan_loads = load_key_counts.filter("row_count = 0 OR counterparts = 0").select(
        *named_columns(
            check_name="IF(row_count = 0, 'load_without_lines', 'line_load')"
        ),
        "orphan_value",
        *named_columns(row_count="row_count + counterparts"),
    )
    orphan_dates = (
        lines.filter(~in_calendar("ship_date"))
        .filter("ship_date IS NOT NULL")
        .groupBy(
            *named_columns(
                check_name="'line_date'", orphan_value="CAST(ship_date AS STRING)"
            )
        )
        .agg(*named_columns(row_count="count(*)"))
    )
    return union_all(
        [
            _find_keys_missing_from_master(
                "line_customer", lines, "customer_id", customers
            ),
            _find_keys_missing_from_master("line_item", lines, "item_id", items),
            orphan_loads,
            _find_keys_missing_from_master(
                "product_commodity", products, "commodity_id", commodities
            ),
            orphan_dates,
        ]
    )


def _count_keys_on_both_sides(
    df: DataFrame, reference_df: DataFrame, key_column: str
) -> DataFrame:
    tagged_keys = union_all(
        side_df.select(
            *named_columns(orphan_value=key_column, is_checked=lit(is_checked))
        )
        for side_df, is_checked in ((df, True), (reference_df, False))
    )
    return (
        tagged_keys.filter("orphan_value IS NOT NULL")
        .groupBy("orphan_value")
        .agg(
            *named_columns(
                row_count="count_if(is_checked)",
                counterparts="count_if(NOT is_checked)",
            )
        )
    )


def _find_keys_missing_from_master(
    check_name: str, df: DataFrame, key_column: str, master_df: DataFrame
) -> DataFrame:
    """Find keys missing from the master table, excluding the default ID.

    A dimension contains its master's IDs plus the default ID, so this avoids building the dimension.
    """
    return (
        _count_keys_on_both_sides(df, master_df, key_column)
        .filter(f"counterparts = 0 AND orphan_value <> '{DEFAULT_ID}'")
        .select(*named_columns(check_name=lit(check_name)), "orphan_value", "row_count")
    )


def find_incomplete_members(
    sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Find customers and items missing a status, HQ or commodity, and total the affected sales."""
    checks = (
        (
            "status_defaulted",
            dim_customer,
            "customer_key",
            "customer_id",
            "status_code",
        ),
        (
            "contract_without_hq",
            dim_customer,
            "customer_key",
            "customer_id",
            "customer_hq_name",
        ),
        ("commodity_defaulted", dim_product, "product_key", "item_id", "commodity_id"),
    )
    incomplete_members = union_all(
        dimension.filter(f"{flag} = 1").select(
            *named_columns(finding=f"'{flag}'", key_name=f"'{key_column}'"),
            *named_columns(
                member_key=key_column, member_id=id_column, recorded_value=value_column
            ),
        )
        for flag, dimension, key_column, id_column, value_column in checks
    )
    sales_by_member = (
        sales.unpivot(
            "revenue", ["customer_key", "product_key"], "key_name", "member_key"
        )
        .groupBy("key_name", "member_key")
        .agg(*named_columns(lines="count(*)"), *sum_columns("revenue"))
    )
    return incomplete_members.join(
        sales_by_member, ["key_name", "member_key"], "left"
    ).select(
        *columns_except(incomplete_members, "key_name"),
        *named_columns(line_count="coalesce(lines, 0)", revenue="coalesce(revenue, 0)"),
    )


def find_conflicting_sheet_prices(
    staged_prices: DataFrame, sales: DataFrame
) -> DataFrame:
    """Find duplicate HQ and commodity pairs in the contract sheet, with their financial exposure.

    ``exposure`` is the difference in sales variance between the lowest and highest listed prices,
    which separates harmless duplicates from urgent conflicts. Sales are included even when no
    listing is valid, because resolving the duplicate then determines whether they are priced at all.
    """
    join_keys = ["customer_hq_id", "commodity_id"]
    duplicates = (
        staged_prices.filter("duplicate_key = 1")
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            *named_columns(
                listings="count(*)",
                lowest_fob="min(contract_fob)",
                highest_fob="max(contract_fob)",
                applied_fob="max(IF(is_clean = 1, contract_fob, NULL))",
            )
        )
    )
    sales_exposure = (
        lookup(sales.select(*join_keys, "qty"), duplicates, join_keys, "inner")
        .groupBy(*join_keys)
        .agg(
            *named_columns(
                lines="count(*)", at_stake="sum((highest_fob - lowest_fob) * qty)"
            )
        )
    )
    return duplicates.join(sales_exposure, join_keys, "left").select(
        *duplicates.columns,
        *named_columns(
            line_count="coalesce(lines, 0)", exposure="coalesce(at_stake, 0)"
        ),
    )


def compute_fiscal_coverage(
    calendar: DataFrame, typed_lines: DataFrame, typed_loads: DataFrame
) -> DataFrame:
    """Count calendar days and days with sales lines or loads in each fiscal quarter.

    Days with lines but no loads, or vice versa, indicate a missing batch of source data.
    """
    daily_counts = (
        union_all(
            [
                typed_lines.select(
                    *named_columns(calendar_date="ship_date", is_line="true")
                ),
                typed_loads.select(
                    *named_columns(calendar_date="load_date", is_line="false")
                ),
            ]
        )
        .groupBy("calendar_date")
        .agg(*named_columns(lines="count_if(is_line)", loads="count_if(NOT is_line)"))
    )
    return (
        calendar.filter("calendar_date IS NOT NULL")
        .join(daily_counts, "calendar_date", "left")
        .groupBy("fiscal_year", "fiscal_quarter")
        .agg(
            *named_columns(
                calendar_days="count(*)",
                days_with_lines="count_if(lines > 0)",
                days_with_loads="count_if(loads > 0)",
                one_sided_days="count_if(lines = 0 OR loads = 0)",
                line_count="coalesce(sum(lines), 0)",
                load_count="coalesce(sum(loads), 0)",
            )
        )
    )
