"""Customer statuses, which identify the program a customer buys under."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class CustomerStatus(NamedTuple):
    """A member of the customer status dimension."""

    status_key: int
    status_code: str
    status_label: str
    sort_order: int
    is_active: int


CUSTOMER_STATUSES = (
    CustomerStatus(1, "CONTRACT", "Contract", 1, 1),
    CustomerStatus(2, "COMMIT", "Commit", 2, 1),
    CustomerStatus(3, "OPENMARKET", "Open Market", 3, 1),
)
UNKNOWN_STATUS = CustomerStatus(-1, "UNKNOWN", "Unknown", 99, 0)

# The customer master uses "OPENMARKET"; orders and contracts use "OPEN MARKET".
MASTER_STATUS_CODES = tuple(status.status_code for status in CUSTOMER_STATUSES)
PROGRAM_CODES = ("CONTRACT", "COMMIT", "OPEN MARKET")


def status_key(code: str) -> Column:
    """Map a status code to its dimension key, or -1 if the code is unrecognized."""
    when_clauses = " ".join(
        f"WHEN '{s.status_code}' THEN {s.status_key}L" for s in CUSTOMER_STATUSES
    )
    return expr(f"CASE {code} {when_clauses} ELSE {UNKNOWN_STATUS.status_key}L END")


def status_label(code: str) -> Column:
    """Map a status code to its display name, or ``Unknown`` if the code is unrecognized."""
    when_clauses = " ".join(
        f"WHEN '{s.status_code}' THEN '{s.status_label}'" for s in CUSTOMER_STATUSES
    )
    return expr(f"CASE {code} {when_clauses} ELSE '{UNKNOWN_STATUS.status_label}' END")
