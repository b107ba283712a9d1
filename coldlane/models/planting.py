"""Planting plan coverage of forecast demand for each commodity's next season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, expr, least, month, when

from coldlane.functions.columns import label_by_threshold, named_columns
from coldlane.functions.dates import parse_month_list
from coldlane.functions.decimals import CASES_TOTAL, safe_divide
from coldlane.functions.parsing import normalize_code, parse_date
from coldlane.models.demand import History, forecast_demand
from coldlane.warehouse.dimensions import join_dimension

# Minimum fraction of the season's demand that the plan must cover for each readiness status.
COVERAGE_THRESHOLDS = {"Ready": 0.95, "Tight": 0.85, "Short": 0}


def stage_plan(planting_plan: DataFrame) -> DataFrame:
    """Keep harvests with a parseable month and positive cases, dropping exact duplicates."""
    harvests = planting_plan.filter("planned_cases > 0").distinct()
    parsed_df = harvests.withColumn("harvest_month", parse_date("harvest_month"))
    return parsed_df.filter("harvest_month IS NOT NULL")


def assess_readiness(
    demand: DataFrame, plan: DataFrame, dim_commodity: DataFrame, history: History
) -> DataFrame:
    """Rate readiness for the first season starting after the history, per commodity sold in it.

    ``plan`` has ``commodity_id``, ``harvest_month`` and ``planned_cases``, with any number of rows
    per month. Commodity IDs are matched ignoring case and padding. Produce is perishable, so a
    surplus in one month does not offset a shortfall in another.
    """
    crop_key = named_columns(crop=normalize_code("commodity_id"))
    harvests = plan.groupBy(
        *crop_key, *named_columns(forecast_month="trunc(harvest_month, 'MONTH')")
    ).agg(*named_columns(planned_cases="sum(planned_cases)"))
    forecasts = forecast_demand(demand, history, horizon=24)
    season_df = _find_next_season(forecasts, dim_commodity, history).select(
        "*", *crop_key
    )
    shortfall = "greatest(forecast_cases - coalesce(planned_cases, 0), 0)"
    return (
        season_df.join(harvests, ["crop", "forecast_month"], "left")
        .select("*", *named_columns(gap=shortfall))
        .groupBy("commodity_id", "season_source")
        .agg(
            *named_columns(
                season_start="min(forecast_month)",
                season_end="last_day(max(forecast_month))",
                forecast_cases="sum(forecast_cases)",
                planned_cases=f"CAST(coalesce(sum(planned_cases), 0) AS {CASES_TOTAL})",
                shortfall_cases="sum(gap)",
                first_short_month="min(IF(gap > 0, forecast_month, NULL))",
            )
        )
        .withColumn(
            "coverage",
            safe_divide("forecast_cases - shortfall_cases", "forecast_cases"),
        )
        .withColumn(
            "readiness",
            label_by_threshold("coverage", COVERAGE_THRESHOLDS, "No Demand"),
        )
    )


def _find_next_season(
    forecasts: DataFrame, dim_commodity: DataFrame, history: History
) -> DataFrame:
    """Select each commodity's next full run of peak months, or the next year if all are peaks.

    If a commodity lists no peak months, the months forecast at or above next year's average are
    used. Each window partition holds only 24 rows.
    """
    commodity_window = Window.partitionBy("commodity_id")
    next_year_cases = expr("IF(ahead < 12, forecast_cases, NULL)")
    peak_threshold = least(
        avg(next_year_cases).over(commodity_window),
        F.max(next_year_cases).over(commodity_window),
    )
    forecast_peaks = collect_set(
        when(next_year_cases >= col("usual"), month("forecast_month"))
    )

    def is_peak(offset: str) -> str:
        return f"array_contains(peaks, month({history.month_at(f'{history.months} + {offset}')}))"

    def find_first_offset(condition: str, default: int) -> str:
        return f"coalesce(get(filter(sequence(0, 11), n -> {condition}), 0), {default})"

    return (
        join_dimension(
            forecasts,
            dim_commodity,
            "commodity_id",
            "commodity_key",
            "seasonality_window",
        )
        .withColumn("listed", parse_month_list("seasonality_window"))
        .select(
            "*",
            *named_columns(
                ahead=f"{history.index_of('forecast_month')} - {history.months}"
            ),
        )
        .withColumn("usual", peak_threshold)
        .withColumn("strong", forecast_peaks.over(commodity_window))
        .select("*", *named_columns(peaks="IF(size(listed) > 0, listed, strong)"))
        .select(
            "*",
            *named_columns(
                opens=find_first_offset(f"{is_peak('n')} AND NOT {is_peak('n - 1')}", 0)
            ),
        )
        .filter(
            f"ahead >= opens AND ahead < opens + {find_first_offset('NOT ' + is_peak('opens + n'), 12)}"
        )
        .select(
            "commodity_id",
            *named_columns(season_source="IF(size(listed) > 0, 'Listed', 'Forecast')"),
            "forecast_month",
            "forecast_cases",
        )
    )
