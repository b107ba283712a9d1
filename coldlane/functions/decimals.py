"""Warehouse decimal types and exact arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

CASES = "decimal(18,4)"
CASES_TOTAL = "decimal(28,4)"
PRICE = "decimal(18,6)"
AMOUNT = "decimal(38,10)"
FREIGHT = "decimal(18,4)"
FREIGHT_TOTAL = "decimal(28,4)"
PALLETS = "decimal(10,2)"
PALLETS_TOTAL = "decimal(20,2)"
WEIGHT = "decimal(10,4)"

# When an operand has precision 38, Spark reduces the result's scale by one to allow for a carry.
_OPERAND_TYPE = "decimal(37,10)"


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles; return null if either operand is null or the denominator is zero."""
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def add_amounts(left: str, right: str) -> Column:
    """Add two amounts exactly, treating a single null as zero; return null if both are null."""
    left = f"CAST({left} AS {_OPERAND_TYPE})"
    right = f"CAST({right} AS {_OPERAND_TYPE})"
    return expr(f"coalesce({left} + {right}, {left}, {right})")


def subtract_amounts(left: str, right: str) -> Column:
    """Subtract ``right`` from ``left`` exactly; return null if either is null."""
    return expr(f"CAST({left} AS {_OPERAND_TYPE}) - CAST({right} AS {_OPERAND_TYPE})")


def relative_change(current: str, prior: str) -> Column:
    """Compute ``(current - prior) / abs(prior)``, so a reduced loss is a positive change."""
    change = subtract_amounts(current, prior).cast("double")
    return try_divide(change, expr(f"abs(CAST({prior} AS DOUBLE))"))
