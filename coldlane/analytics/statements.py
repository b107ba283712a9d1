"""Customer statements per fiscal period."""

from pyspark.sql import DataFrame

from coldlane.functions.columns import named_columns
from coldlane.functions.dates import MONTH_COLUMNS, fiscal_columns
from coldlane.operators.joins import lookup
from coldlane.warehouse.policy import Policy
from coldlane.warehouse.reports import RECENT_MONTHS

_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "customer_hq_name",
    "customer_region",
    "customer_segment",
)
_FYTD_COLUMNS = {
    "revenue": "fytd_revenue",
    "total_variance": "fytd_variance",
    "combined_margin": "fytd_combined_margin",
}
_EXCEPTION_COUNT_COLUMNS = ("negative_variance_lines", "no_match_lines")


def build_fiscal_statements(
    performance: DataFrame, dim_customer: DataFrame, policy: Policy
) -> DataFrame:
    """Build one row per customer and month, from its first sale to the latest month in the data.

    ``performance`` is the monthly customer performance table. It is read three times, so callers
    should reuse it via ``Warehouse.share``. Each customer has at most 132 rows, so window
    partitions stay small regardless of sales volume.
    """
    performance = performance.select(
        "*", *named_columns(month="calendar_year * 12 + calendar_month - 1")
    )
    first_months = performance.groupBy("customer_key").agg(
        *named_columns(first="min(month)")
    )
    month_spine = (
        lookup(
            first_months,
            dim_customer.select("customer_key", *_CUSTOMER_COLUMNS),
            "customer_key",
        )
        .withColumn("last", performance.agg(*named_columns(last="max(month)")).scalar())
        .select(
            "customer_key",
            *_CUSTOMER_COLUMNS,
            *named_columns(month="explode(sequence(first, last))"),
        )
    )
    measures = [*_FYTD_COLUMNS, *_EXCEPTION_COUNT_COLUMNS]
    gap_filled = month_spine.join(
        performance.select("customer_key", "month", *measures),
        ["customer_key", "month"],
        "left",
    ).select(
        *month_spine.columns,
        *named_columns(
            calendar_year="int(month DIV 12)", calendar_month="month % 12 + 1"
        ),
        *named_columns(**{measure: f"coalesce({measure}, 0)" for measure in measures}),
    )

    def over_clause(*partition_columns: str, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(['customer_key', *partition_columns])} ORDER BY month {frame})"

    year_partition = [] if policy.recent_months_cross_year else ["calendar_year"]
    rolling_window = over_clause(
        *year_partition, frame=f"ROWS {RECENT_MONTHS - 1} PRECEDING"
    )
    return gap_filled.select(
        "*", *fiscal_columns(policy.fiscal_start_month)
    ).selectExpr(
        "customer_key",
        *_CUSTOMER_COLUMNS,
        *MONTH_COLUMNS,
        "fiscal_year",
        "fiscal_quarter",
        "fiscal_period",
        *_FYTD_COLUMNS,
        *(
            f"sum({measure}) {over_clause('fiscal_year')} AS {alias}"
            for measure, alias in _FYTD_COLUMNS.items()
        ),
        f"lag(revenue, 12) {over_clause()} AS prior_year_revenue",
        *(
            f"sum({column}) {rolling_window} AS recent_{column}"
            for column in _EXCEPTION_COUNT_COLUMNS
        ),
    )
