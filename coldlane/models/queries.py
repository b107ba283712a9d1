"""Queries that compute suggestions, estimates and forecasts from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldlane.functions.dates import CALENDAR_END
from coldlane.models import demand, planting
from coldlane.models.commodity_classifier import suggest_commodities
from coldlane.models.freight_charge import estimate_charges
from coldlane.operators.lineage import materialize
from coldlane.warehouse.model import Warehouse


def suggest_commodity_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a commodity for each produce item, using a model trained on the mapped items."""
    return suggest_commodities(Warehouse.over(spark, data_dir).stg_product_master)


def estimate_missing_freight_charge(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 11, 1)
) -> DataFrame:
    """Estimate the expected charge for each delivered load, including unbilled loads."""
    return estimate_charges(Warehouse.over(spark, data_dir).stg_load_freight, test_from)


def forecast_commodity_demand(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 3, 1),
    history_months: int = 21,
    horizon: int = 3,
) -> DataFrame:
    """Return forecast and actual cases per commodity for the months after the history."""
    monthly_demand = materialize(
        demand.aggregate_monthly_demand(Warehouse.over(spark, data_dir).commodity_lines)
    )
    forecasts = demand.forecast_demand(
        monthly_demand, demand.History(first_month, history_months), horizon
    )
    return demand.join_actuals(forecasts, monthly_demand)


def planting_readiness(
    spark: SparkSession, data_dir: str, as_of: date = CALENDAR_END
) -> DataFrame:
    """Assess plan coverage of each commodity's next season, using sales up to ``as_of``."""
    warehouse = Warehouse.over(spark, data_dir)
    monthly_demand = materialize(
        demand.aggregate_monthly_demand(warehouse.commodity_lines)
    )
    plan = planting.stage_plan(warehouse.input("planting_plan"))
    history = demand.History.of_trade(monthly_demand, as_of)
    return planting.assess_readiness(
        monthly_demand, plan, warehouse.dim_commodity, history
    )
