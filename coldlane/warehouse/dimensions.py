"""Dimension tables with one row per member, surrogate keys and a default member.

Surrogate keys are assigned from 1 in natural key order, so they do not depend on input order.
Fact rows with no matching member reference the default member, which has key -1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, when
from pyspark.sql.types import IntegerType, LongType

from coldlane.functions import dates
from coldlane.functions.columns import flag_columns, named_columns
from coldlane.functions.statuses import CUSTOMER_STATUSES, UNKNOWN_STATUS, status_key
from coldlane.operators.duplicates import with_duplicate_rank
from coldlane.operators.joins import lookup, union_all
from coldlane.operators.ranking import with_sequence_number
from coldlane.sources.inputs import create_literal_df
from coldlane.sources.schemas import build_schema

DEFAULT_KEY = -1
DEFAULT_ID = "UNKNOWN"
DEFAULT_NAME = "Unknown"

SURROGATE_KEYS = {
    "dim_customer_status": "status_key",
    "dim_commodity": "commodity_key",
    "dim_date": "date_key",
    "dim_carrier": "carrier_key",
    "dim_shipto": "ship_to_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
}

_STATUS_SCHEMA = build_schema(
    "status_key status_code status_label sort_order is_active",
    status_key=LongType(),
    sort_order=IntegerType(),
    is_active=IntegerType(),
)


def join_dimension(
    df: DataFrame, dimension: DataFrame, id_column: str, key: str, *attributes: str
) -> DataFrame:
    """Look up the surrogate ``key`` and ``attributes`` by exact match on ``id_column``.

    Unmatched rows get the default key and null attributes.
    """
    members = dimension.filter(f"{key} <> {DEFAULT_KEY}").select(
        id_column, key, *attributes
    )
    joined = lookup(df, members, id_column)
    return joined.withColumn(key, expr(f"coalesce({key}, {DEFAULT_KEY})"))


def _build_dimension(
    members: DataFrame, key: str, id_column: str, **default_member
) -> DataFrame:
    """Assign surrogate keys and append the default member, with nulls for unspecified columns."""
    keyed = with_sequence_number(members, key, [id_column]).select(
        key, *members.columns
    )
    return _append_row(
        keyed, {key: DEFAULT_KEY, id_column: DEFAULT_ID, **default_member}
    )


def _append_row(df: DataFrame, values: dict[str, object]) -> DataFrame:
    empty_row = df.sparkSession.range(1, numPartitions=1).select()
    row = empty_row.withColumns(
        {column: lit(value) for column, value in values.items()}
    )
    return union_all([df, row])


def build_date_dimension(
    typed_lines: DataFrame, fiscal_start_month: int = dates.FISCAL_START_MONTH
) -> DataFrame:
    """Build one row per calendar day, with period flags as of the latest in-range ship date."""
    report_date = typed_lines.agg(
        F.max(when(dates.in_calendar("ship_date"), col("ship_date")))
    )
    day_count = (dates.CALENDAR_END - dates.CALENDAR_START).days + 1
    date_expr = f"date_add({dates.date_literal(dates.CALENDAR_START)}, CAST(id AS INT))"
    days = typed_lines.sparkSession.range(day_count, numPartitions=1).select(
        *named_columns(calendar_date=date_expr, report_date=report_date.scalar()),
        *dates.calendar_month_columns(date_expr),
    )
    period_conditions = dates.reporting_period_conditions(
        "calendar_date", "report_date"
    )
    calendar = days.select(
        *named_columns(date_key=dates.date_key("calendar_date")),
        "calendar_date",
        "calendar_year",
        *named_columns(calendar_quarter="quarter(calendar_date)"),
        "calendar_month",
        *named_columns(
            month_name="date_format(calendar_date, 'MMMM')",
            day_of_week="dayofweek(calendar_date) - 1",
            day_name="date_format(calendar_date, 'EEEE')",
            day_of_month="day(calendar_date)",
            day_of_year="dayofyear(calendar_date)",
            week_of_year="weekofyear(calendar_date)",
        ),
        *flag_columns(is_weekend="weekday(calendar_date) >= 5"),
        *named_columns(
            year_month_label="date_format(calendar_date, 'yyyy-MM')",
            quarter_label="date_format(calendar_date, 'QQQ yyyy')",
        ),
        *dates.fiscal_columns(fiscal_start_month),
        *flag_columns(
            is_ytd=period_conditions["YTD"],
            is_rolling_4_weeks=period_conditions["Rolling4Weeks"],
            is_rolling_8_weeks=period_conditions["Rolling8Weeks"],
        ),
    )
    defaults_by_type = {"int": DEFAULT_KEY, "string": DEFAULT_NAME, "date": None}
    default_member = {
        column: 0 if column.startswith("is_") else defaults_by_type[dtype]
        for column, dtype in calendar.dtypes
    }
    return _append_row(calendar, default_member)


def build_status_dimension(dim_customer: DataFrame) -> DataFrame:
    """Build the customer status dimension, with an active customer count per status."""
    statuses = create_literal_df(
        dim_customer.sparkSession, [*CUSTOMER_STATUSES, UNKNOWN_STATUS], _STATUS_SCHEMA
    )
    active_counts = dim_customer.groupBy("status_key").agg(
        *named_columns(active_customers="sum(is_active)")
    )
    return statuses.join(active_counts, "status_key", "left").fillna(
        0, "active_customers"
    )


def build_commodity_dimension(commodity_reference: DataFrame) -> DataFrame:
    """Build the commodity hierarchy dimension. A missing group defaults to the commodity ID."""
    normalized = commodity_reference.select(
        "commodity_id",
        *named_columns(
            commodity_name="trim(commodity_name)",
            commodity_group="coalesce(nullif(trim(commodity_group), ''), commodity_id)",
            commodity_category="trim(commodity_category)",
        ),
        "seasonality_window",
        *flag_columns(is_active="active_flag = 'Y'"),
    )
    ranked = with_duplicate_rank(normalized, ["commodity_id"], [desc("is_active")])
    return _build_dimension(
        ranked.filter("dedup_rank = 1").select(*normalized.columns),
        "commodity_key",
        "commodity_id",
        commodity_name=DEFAULT_NAME,
        commodity_group=DEFAULT_ID,
        commodity_category=DEFAULT_ID,
        is_active=0,
    )


def build_carrier_dimension(staged_loads: DataFrame) -> DataFrame:
    """Derive the carrier dimension from clean loads, since there is no carrier master."""
    carriers = (
        staged_loads.filter("is_clean = 1")
        .groupBy("carrier_id")
        .agg(
            *named_columns(
                first_observed_date="min(load_date)",
                last_observed_date="max(load_date)",
            )
        )
        .withColumn("is_active", lit(1))
    )
    return _build_dimension(carriers, "carrier_key", "carrier_id", is_active=0)


def build_shipto_dimension(shipto_reference: DataFrame) -> DataFrame:
    """Build one row per ship-to location, preferring active records, then the earliest batch."""
    normalized = shipto_reference.select(
        "ship_to_id",
        "customer_id",
        *named_columns(
            ship_to_name="trim(ship_to_name)",
            city="trim(city)",
            state_province="trim(state_province)",
        ),
        *flag_columns(is_active="active_flag = 'Y'"),
        "batch_id",
    )
    dedup_order = [desc("is_active"), asc_nulls_last("batch_id")]
    ranked = with_duplicate_rank(normalized, ["ship_to_id"], dedup_order)
    return _build_dimension(
        ranked.filter("dedup_rank = 1").drop("dedup_rank", "batch_id"),
        "ship_to_key",
        "ship_to_id",
        ship_to_name=DEFAULT_NAME,
        is_active=0,
        duplicate_count=0,
    )


def build_product_dimension(
    staged_products: DataFrame, dim_commodity: DataFrame
) -> DataFrame:
    """Build the product dimension from each item's top-ranked record.

    Items that fail data quality checks are retained so their sales still join to a product.
    """
    deduplicated = staged_products.filter("dedup_rank = 1")
    products = join_dimension(
        deduplicated, dim_commodity, "commodity_id", "commodity_key"
    ).select(
        "item_id",
        "commodity_key",
        "commodity_id",
        "item_description",
        "item_category",
        "pack_size",
        "unit_of_measure",
        "organic_conventional_flag",
        "active_flag",
        "weight_per_case",
        "missing_commodity",
        *flag_columns(commodity_defaulted=f"commodity_key = {DEFAULT_KEY}"),
        "is_clean",
    )
    return _build_dimension(
        products,
        "product_key",
        "item_id",
        commodity_key=DEFAULT_KEY,
        item_description=DEFAULT_NAME,
        active_flag="N",
        missing_commodity=0,
        commodity_defaulted=0,
        is_clean=0,
    )


def product_keys(staged_products: DataFrame) -> DataFrame:
    """Build only the key, item ID and commodity ID columns of :func:`build_product_dimension`.

    This avoids reading the commodity hierarchy.
    """
    deduplicated = staged_products.filter("dedup_rank = 1").select(
        "item_id", "commodity_id"
    )
    return _build_dimension(deduplicated, "product_key", "item_id")


def build_customer_dimension(staged_customers: DataFrame) -> DataFrame:
    """Build the customer dimension from each account's top-ranked record.

    Accounts that fail data quality checks are retained so their sales still join to a customer.
    """
    return assign_customer_keys(select_customer_attributes(staged_customers))


def select_customer_attributes(
    staged_customers: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Select dimension attributes and ``extra_columns`` from each account's top-ranked record."""
    deduplicated = staged_customers.filter("dedup_rank = 1")
    return deduplicated.withColumn("status_key", status_key("customer_status")).select(
        "customer_id",
        "customer_hq_id",
        "customer_hq_name",
        "customer_name",
        *named_columns(status_code="customer_status"),
        "status_key",
        "customer_region",
        "customer_segment",
        "sales_rep_id",
        *flag_columns(is_active="active_flag = 'Y'"),
        "duplicate_key",
        "missing_hq",
        "contract_without_hq",
        *flag_columns(status_defaulted=f"status_key = {DEFAULT_KEY}"),
        "is_clean",
        *extra_columns,
    )


def assign_customer_keys(customers: DataFrame) -> DataFrame:
    """Assign surrogate keys to customer attribute rows and append the default member."""
    flag_defaults = {column: 0 for column, dtype in customers.dtypes if dtype == "int"}
    return _build_dimension(
        customers,
        "customer_key",
        "customer_id",
        customer_hq_name=DEFAULT_NAME,
        customer_name=DEFAULT_NAME,
        status_code=UNKNOWN_STATUS.status_code,
        status_key=UNKNOWN_STATUS.status_key,
        **flag_defaults,
    )
