"""Reporting calendar helpers: date range, date keys, fiscal periods and to-date windows."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from coldlane.functions.columns import named_columns

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)
FISCAL_START_MONTH = 10

MONTH_COLUMNS = ("calendar_year", "calendar_month")

_MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def date_literal(day: date) -> str:
    """Format ``day`` as a Spark SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def in_calendar(day: str) -> Column:
    """Check if ``day`` is in the calendar range. Monthly metrics exclude other dates as typos."""
    return expr(
        f"{day} >= {date_literal(CALENDAR_START)} AND {day} <= {date_literal(CALENDAR_END)}"
    )


def date_key(day: str) -> Column:
    """Convert ``day`` to a yyyymmdd integer key, or -1 (the default member) if it is null."""
    return expr(f"coalesce(year({day}) * 10000 + month({day}) * 100 + day({day}), -1)")


def calendar_month_columns(day: str) -> list[Column]:
    """Extract ``calendar_year`` and ``calendar_month`` columns from ``day``."""
    return named_columns(calendar_year=f"year({day})", calendar_month=f"month({day})")


def fiscal_columns(start_month: int = FISCAL_START_MONTH) -> list[Column]:
    """Derive fiscal year (labeled by its end year), quarter and period from the calendar month."""
    month_offset = f"pmod(calendar_month - {start_month}, 12)"
    return named_columns(
        fiscal_year=f"calendar_year + IF(calendar_month + 11 - {month_offset} > 12, 1, 0)",
        fiscal_quarter=f"CAST({month_offset} DIV 3 + 1 AS INT)",
        fiscal_period=f"{month_offset} + 1",
    )


def reporting_period_conditions(day: str, report_date: str) -> dict[str, str]:
    """Map each period ending on ``report_date`` to a SQL date range predicate on ``day``."""
    start_dates = {
        "YTD": f"trunc({report_date}, 'YEAR')",
        "Rolling4Weeks": f"date_sub({report_date}, 28)",
        "Rolling8Weeks": f"date_sub({report_date}, 56)",
    }
    return {
        name: f"{day} >= {start} AND {day} <= {report_date}"
        for name, start in start_dates.items()
    }


def parse_month_list(column: str) -> Column:
    """Parse a list like ``Jun,Jul,Aug`` into distinct month numbers, ignoring invalid entries."""
    month_names = ", ".join(f"'{name}'" for name in _MONTH_NAMES)
    month_number = (
        f"CAST(array_position(array({month_names}), upper(trim(entry))) AS INT)"
    )
    entries = f"split(coalesce({column}, ''), ',')"
    return expr(
        f"array_remove(array_distinct(transform({entries}, entry -> {month_number})), 0)"
    )
