"""Warehouse variant that prices sales with effective-dated rules instead of the contract sheet."""

from pyspark.sql import DataFrame

from coldlane.pricing import dated_rules, matching
from coldlane.warehouse.model import Warehouse, table


class DatedPricingWarehouse(Warehouse):
    """A warehouse that applies the contract price effective on each sale's ship date.

    All downstream calculations, exceptions and reports use that price.
    """

    @table
    def offers_by_date(self):
        return matching.index_offers(
            dated_rules.stage_rules(self.input("dated_contracts"))
        )

    def with_contract(self, lines: DataFrame) -> DataFrame:
        return matching.with_effective_offer(lines, self.offers_by_date)
