"""Monthly demand forecasting per commodity.

Demand is modelled as a company-wide growth trend times a per-commodity annual seasonality. All
commodities share the same design matrix, so their least-squares coefficients are the same weighted
sums of their monthly cases, and a single aggregation fits them all.
"""

from dataclasses import dataclass
from datetime import date
from statistics import median

import numpy as np
from pyspark.sql import DataFrame

from coldlane.functions.columns import named_columns
from coldlane.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    date_literal,
    in_calendar,
)
from coldlane.functions.decimals import CASES_TOTAL

# Annual and semiannual Fourier harmonics.
_HARMONICS = (1, 2)
# Leading and trailing months below this fraction of the median monthly volume are outliers.
_OUTLIER_SHARE = 0.1


@dataclass(frozen=True)
class History:
    """The training window of a forecast: at least 12 consecutive months."""

    first_month: date
    months: int

    def __post_init__(self):
        if self.first_month.day != 1 or self.months < 12:
            raise ValueError(
                "a history starts on the first of a month and covers 12 or more"
            )

    @classmethod
    def of_trade(cls, demand: DataFrame, as_of: date = CALENDAR_END) -> "History":
        """Return the window from the first to the last active month completed by ``as_of``.

        A few lines with outlier dates, such as samples or a mistyped year, do not extend the
        window. A window shorter than a year is padded at the start with zero-sales months.
        """
        is_complete = f"last_day(month) <= {date_literal(as_of)}"
        complete_df = demand.filter(in_calendar("month")).filter(is_complete)
        totals = dict(
            complete_df.groupBy("month")
            .agg(*named_columns(cases="double(sum(cases))"))
            .collect()
        )
        min_cases = _OUTLIER_SHARE * median(totals.values() or [0])
        active_months = [
            month for month, cases in totals.items() if cases >= min_cases
        ] or [CALENDAR_START]
        first, last = (
            12 * day.year + day.month - 1
            for day in (min(active_months), max(active_months))
        )
        first = min(first, last - 11)
        return cls(date(first // 12, first % 12 + 1, 1), last - first + 1)

    def index_of(self, month: str) -> str:
        """Return a SQL expression for the zero-based index of ``month`` in the history."""
        return f"int(months_between({month}, {date_literal(self.first_month)}))"

    def month_at(self, index: str) -> str:
        """Return a SQL expression for the month at ``index``."""
        return f"add_months({date_literal(self.first_month)}, {index})"


def aggregate_monthly_demand(lines: DataFrame) -> DataFrame:
    """Sum cases sold by commodity and ``month``, represented by its first day."""
    return (
        lines.filter("commodity_id IS NOT NULL")
        .groupBy("commodity_id", *named_columns(month="trunc(ship_date, 'MONTH')"))
        .agg(*named_columns(cases="sum(qty)"))
    )


def forecast_demand(demand: DataFrame, history: History, horizon: int) -> DataFrame:
    """Forecast the ``horizon`` months after the history for each commodity sold in it.

    ``baseline_cases`` is the monthly mean, a naive baseline for evaluating the forecast.
    """
    train_df = demand.select(
        "commodity_id", "cases", *named_columns(t=history.index_of("month"))
    ).filter(f"t >= 0 AND t < {history.months}")
    models = _fit_seasonal_model(
        train_df.withColumn(
            "growth", _estimate_monthly_growth(train_df, history).scalar()
        ),
        history,
    )

    # Center each Fourier term over the history so that shrinkage does not change the mean.
    term_means = _build_design_matrix(history).mean(axis=0)[1:]
    seasonality = " + ".join(
        f"{name} * ({term} - {float(mean)!r}D)"
        for (name, term), mean in zip(_waves().items(), term_means, strict=True)
    )
    future_index = (
        f"explode(sequence({history.months}, {history.months + horizon - 1}))"
    )
    return models.select("*", *named_columns(t=future_index)).select(
        "commodity_id",
        *named_columns(forecast_month=history.month_at("t")),
        "baseline_cases",
        *named_columns(
            forecast_cases=f"greatest((level + {seasonality}) * pow(growth, t), 0D)"
        ),
    )


def join_actuals(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Left-join actual cases sold to the forecasts by commodity and month."""
    actuals = demand.withColumnRenamed("month", "forecast_month")
    return forecasts.join(actuals, ["commodity_id", "forecast_month"], "left").select(
        "commodity_id",
        "forecast_month",
        *named_columns(actual_cases=f"CAST(coalesce(cases, 0) AS {CASES_TOTAL})"),
        "baseline_cases",
        "forecast_cases",
    )


def _waves() -> dict[str, str]:
    """Map each seasonal coefficient name to its Fourier term, as SQL over the month index ``t``."""
    return {
        f"{function}_{harmonic}": f"{function}(t * {harmonic} * pi() / 6)"
        for harmonic in _HARMONICS
        for function in ("cos", "sin")
    }


def _build_design_matrix(history: History) -> np.ndarray:
    """Build one row per month of history: an intercept followed by the :func:`_waves` terms."""
    angles = np.arange(history.months) * np.pi / 6
    terms = [
        function(harmonic * angles)
        for harmonic in _HARMONICS
        for function in (np.cos, np.sin)
    ]
    return np.column_stack([np.ones(history.months), *terms])


def _estimate_monthly_growth(train_df: DataFrame, history: History) -> DataFrame:
    """Estimate monthly growth from year-over-year total sales, which cancels out seasonality."""
    current_total = "double(sum(IF(t >= 12, cases, NULL)))"
    prior_total = f"double(sum(IF(t < {history.months - 12}, cases, NULL)))"
    return train_df.agg(
        *named_columns(
            growth=f"pow(coalesce(try_divide({current_total}, {prior_total}), 1), 1 / 12)"
        )
    )


def _fit_seasonal_model(train_df: DataFrame, history: History) -> DataFrame:
    """Fit each commodity's level and Fourier coefficients. Missing months count as zero sales.

    Each harmonic is shrunk by the fraction of its power attributable to noise, so a commodity
    with sparse sales falls back to its mean.
    """
    design_matrix = _build_design_matrix(history)
    weights = np.linalg.pinv(design_matrix)
    terms = {"intercept": "1", **_waves()}

    aggregates = {"level": f"sum(y) / {history.months}", "squares": "sum(y * y)"}
    for (name, term), row in zip(terms.items(), weights, strict=True):
        aggregates[name] = (
            f"sum(y * array({', '.join(f'{float(weight)!r}D' for weight in row)})[t])"
        )
        aggregates[f"{name}_moment"] = f"sum(y * {term})"
    explained_squares = " + ".join(f"{name} * {name}_moment" for name in terms)
    residual_variance = (
        f"greatest(squares - ({explained_squares}), 0) / {history.months - len(terms)}"
    )

    noise_gain = dict(zip(terms, (weights**2).sum(axis=1), strict=True))
    coefficients = {}
    for harmonic in _HARMONICS:
        cos, sin = f"cos_{harmonic}", f"sin_{harmonic}"
        noise_power = f"noise * {float(noise_gain[cos] + noise_gain[sin])!r}D"
        shrinkage_factor = (
            f"greatest(1 - try_divide({noise_power}, {cos} * {cos} + {sin} * {sin}), 0)"
        )
        coefficients |= {
            cos: f"{cos} * {shrinkage_factor}",
            sin: f"{sin} * {shrinkage_factor}",
        }

    return (
        train_df.select("*", *named_columns(y="cases / pow(growth, t)"))
        .groupBy("commodity_id", "growth")
        .agg(
            *named_columns(
                baseline_cases=f"double(sum(cases)) / {history.months}", **aggregates
            )
        )
        .select("*", *named_columns(noise=residual_variance))
        .select(
            "commodity_id",
            "growth",
            "baseline_cases",
            "level",
            *named_columns(**coefficients),
        )
    )
