"""Column expressions for parsing numbers, currency amounts and dates from exported strings.

Spark's casts are more permissive than the export formats (exponents, a bare year, tab padding), so
each parser validates the format first. Invalid input returns null unless stated otherwise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *\z"
_ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d?-\d\d?(?: |\z)"
_US_TIMESTAMP_PATTERN = r"^ *\d\d?/\d\d?/(?!0000)\d{4} (?:[01]?\d|2[0-3]):[0-5]\d *\z"

# Spreadsheets count days from 1899-12-30; these serial numbers are 0001-01-01 and 9999-12-31.
_SERIAL_EPOCH = "1899-12-30"
_FIRST_SERIAL, _LAST_SERIAL = -693_593, 2_958_465


def normalize_code(text: str) -> Column:
    """Trim and uppercase a code for comparison."""
    return expr(f"upper(trim({text}))")


def parse_number(text: str, number_type: str) -> Column:
    """Parse a signed decimal, rounding half away from zero. Return null on overflow."""
    return expr(
        f"IF({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS {number_type}), NULL)"
    )


def require_parsed(parsed: Column, column: str) -> Column:
    """Return ``parsed``, failing the job with the raw value if a non-null ``column`` is invalid."""
    error_expr = f"raise_error(concat('{column} is not a number that fits its type: ', {column}))"
    return coalesce(parsed, expr(f"IF({column} IS NULL, NULL, {error_expr})"))


def parse_money(text: str, number_type: str) -> Column:
    """Parse an amount like ``$1,234.50``. Only digits and points are kept, so any sign is lost."""
    return expr(f"try_cast(regexp_replace({text}, '[^0-9.]', '') AS {number_type})")


def parse_date(text: str) -> Column:
    """Parse a ``yyyy-M-d`` date, ignoring any space-separated suffix."""
    date_part = f"substring_index(ltrim({text}), ' ', 1)"
    return expr(
        f"IF({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({date_part} AS DATE), NULL)"
    )


def parse_timestamp_date(text: str) -> Column:
    """Parse the date of an ``M/d/yyyy H:mm`` timestamp, independent of the session time zone."""
    year = f"left(substring_index({text}, '/', -1), 4)"
    month_and_day = f"replace(ltrim(substring_index({text}, '/', 2)), '/', '-')"
    date_expr = f"try_cast(concat({year}, '-', {month_and_day}) AS DATE)"
    return expr(f"IF({text} RLIKE r'{_US_TIMESTAMP_PATTERN}', {date_expr}, NULL)")


def parse_timestamp(text: str) -> Column:
    """Parse an ``M/d/yyyy H:mm`` string as a timestamp without time zone."""
    time_parts = f"split(substring_index(rtrim({text}), ' ', -1), ':')"
    since_midnight = expr(
        f"make_dt_interval(0, int({time_parts}[0]), int({time_parts}[1]))"
    )
    date = parse_timestamp_date(text)
    return when(date.isNotNull(), date.cast("timestamp_ntz") + since_midnight)


def parse_serial_date(serial: str) -> Column:
    """Convert a spreadsheet serial to the nearest date, so afternoons round up to the next day."""
    return expr(
        f"IF(rint({serial}) BETWEEN {_FIRST_SERIAL} AND {_LAST_SERIAL},"
        f" date_add(DATE '{_SERIAL_EPOCH}', CAST(rint({serial}) AS INT)), NULL)"
    )
