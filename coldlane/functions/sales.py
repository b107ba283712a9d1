"""Business rules for sales lines: line keys, contract tiers and contract price variance."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from coldlane.functions.columns import label_by_threshold

LINE_KEY = ("sales_id", "load_id", "item_id")

# Lower bound on total variance for each loss band.
PRICING_LOSS_THRESHOLDS = {"Low": -100, "Medium": -1000, "High": -10000}


class Tier(NamedTuple):
    """A contract hierarchy level, with the two join keys that match rules to sales lines."""

    number: int
    label: str
    party: str
    product: str


CUSTOMER_ITEM = Tier(1, "Tier1_CustomerItem", "customer_id", "item_id")
HQ_ITEM = Tier(2, "Tier2_HQItem", "customer_hq_id", "item_id")
HQ_COMMODITY = Tier(3, "Tier3_HQCommodity", "customer_hq_id", "commodity_id")
TIERS = (CUSTOMER_ITEM, HQ_ITEM, HQ_COMMODITY)
NO_MATCH = "NoMatch"


def composite_key(*parts: str) -> Column:
    """Build a pipe-delimited composite key, rendering null parts as ``NULL``."""
    coalesced_parts = ", ".join(f"coalesce({part}, 'NULL')" for part in parts)
    return expr(f"concat_ws('|', {coalesced_parts})")


def total_variance(actual_fob: str, contract_fob: str, qty: str) -> Column:
    """Compute the exact gain or loss against the contract price, so equal prices give zero."""
    return expr(f"({actual_fob} - {contract_fob}) * {qty}")


def pricing_result(variance: str) -> Column:
    """Classify a line as above, at or below its contract price, or as having no contract match."""
    return expr(f"""CASE
            WHEN {variance} > 0 THEN 'Favorable'
            WHEN {variance} = 0 THEN 'At Contract'
            WHEN {variance} < 0 THEN 'Unfavorable'
            ELSE 'No Contract Match'
        END""")


def pricing_loss_band(variance: str) -> Column:
    """Return the severity band of a sale below contract price, from ``Low`` to ``Critical``."""
    return label_by_threshold(variance, PRICING_LOSS_THRESHOLDS, "Critical")
