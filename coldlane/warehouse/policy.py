"""Configurable business rules."""

from dataclasses import dataclass

from coldlane.functions.dates import FISCAL_START_MONTH


@dataclass(frozen=True)
class Policy:
    """Business rule settings for the warehouse.

    Attributes:
        fiscal_start_month: First month of the fiscal year.
        accept_spaced_open_market: Normalize the master status ``OPEN MARKET`` to ``OPENMARKET``.
            By default it is invalid, which excludes those customers from the scorecard.
        recent_months_cross_year: Allow the scorecard's three-month lookback to extend into the
            previous calendar year. By default it starts no earlier than January.
    """

    fiscal_start_month: int = FISCAL_START_MONTH
    accept_spaced_open_market: bool = False
    recent_months_cross_year: bool = False

    def __post_init__(self):
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError(
                f"fiscal_start_month must be 1 to 12, not {self.fiscal_start_month}"
            )
