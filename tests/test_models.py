"""Tests for model accuracy on held-out data, data leakage and robustness to outliers."""

import math
from datetime import date
from decimal import Decimal
from statistics import mean

import pyarrow as pa
import pytest

from coldlane.models import demand, planting, queries
from coldlane.models.commodity_classifier import suggest_commodities
from coldlane.models.freight_charge import estimate_charges
from tests.builders import (
    commodity,
    line,
    load,
    mapping,
    product,
    values,
    make_warehouse,
)

TWO_YEARS = demand.History(date(2023, 1, 1), 24)


def test_commodity_classifier_accuracy_on_held_out_items(spark, sample_dir):
    items = queries.suggest_commodity_mapping(spark, sample_dir(0.001)).collect()
    mapped = [item for item in items if item.known_commodity is not None]
    held_out = [item for item in items if item.is_held_out]
    labels = {item.known_commodity for item in mapped if not item.is_held_out}

    assert len(held_out) == round(len(mapped) / 5) and set(held_out) < set(
        mapped
    ) < set(items)
    assert all(
        item.suggested_commodity in labels and 0 <= item.confidence <= 1
        for item in items
    )
    assert (
        mean(item.suggested_commodity == item.known_commodity for item in held_out)
        >= 0.7
    )


def get_suggestions(spark, descriptions: list[str], commodities: list[str]):
    warehouse = make_warehouse(
        spark,
        product_master=[
            product(item_id=f"P{n}", item_description=text, item_category=None)
            for n, text in enumerate(descriptions)
        ],
        commodity_mapping=[
            mapping(item_id=f"P{n}", commodity_id=name)
            for n, name in enumerate(commodities)
        ],
    )
    return {
        row.item_id: row
        for row in suggest_commodities(warehouse.stg_product_master).collect()
    }


def test_suggestions_ignore_case_and_held_out_labels(spark):
    descriptions = ["Red Beets", "Mâche bagged"] * 5 + ["mâc 12 ct", "12"]
    commodities = ["Beet", "Mâche"] * 5
    first = get_suggestions(spark, descriptions, commodities)
    assert first["P10"].suggested_commodity == "Mâche"

    relabelled = [
        "Plum" if first[f"P{n}"].is_held_out else c for n, c in enumerate(commodities)
    ]
    second = get_suggestions(
        spark, [text.swapcase() for text in descriptions], relabelled
    )
    assert {id_: row[2:] for id_, row in second.items()} == {
        i: r[2:] for i, r in first.items()
    }


@pytest.mark.parametrize(
    ("commodities", "expected"), [([], (None, None)), (["Beet"], ("Beet", 1))]
)
def test_suggestions_with_zero_or_one_training_example(spark, commodities, expected):
    unmapped = get_suggestions(spark, ["Beets", "Plums"], commodities)["P1"]
    assert (unmapped.suggested_commodity, unmapped.confidence) == expected


@pytest.mark.parametrize("scale", [0.001, 0.01])
def test_charge_estimates_outperform_mean_baseline(spark, sample_dir, scale):
    loads = queries.estimate_missing_freight_charge(spark, sample_dir(scale)).collect()
    train_mean = mean(float(row.charged) for row in loads if row.row_role == "train")
    test_rows = [row for row in loads if row.row_role == "test"]
    mae = mean(abs(row.estimated_charge - float(row.charged)) for row in test_rows)

    assert all(0 <= row.estimated_charge < math.inf for row in loads)
    assert mae <= 0.6 * mean(abs(train_mean - float(row.charged)) for row in test_rows)


def get_charge_estimates(spark, loads: list[dict]) -> dict[str, float]:
    lines = [line(load_id=row["load_id"]) for row in loads]
    staged = make_warehouse(
        spark, freight_loads=loads, order_lines=lines
    ).stg_load_freight
    return dict(
        values(
            estimate_charges(staged, date(2024, 11, 1)), "load_id", "estimated_charge"
        )
    )


def test_charge_model_learns_carrier_markups_without_test_set_leakage(spark):
    train_loads = [
        load(
            load_id=f"{carrier}{n}", carrier_name=carrier, load_shipping_charged=charge
        )
        for carrier, charge in (("Cheap", "800"), ("Dear", "1800"))
        for n in range(200)
    ]
    scoring_loads = [
        load(load_id="dear", carrier_name="Dear", load_shipping_charged="0"),
        load(
            load_id="unseen",
            carrier_name=None,
            warehouse="New",
            load_shipping_charged=None,
        ),
        load(load_id="no cost", load_shipping_cost="0", load_shipping_charged=None),
        load(load_id="test", ship_date="2024-11-01", load_shipping_charged="99999999"),
    ]
    estimates = get_charge_estimates(spark, train_loads + scoring_loads)
    assert estimates["dear"] == pytest.approx(1800, rel=0.01)
    assert [
        estimates["unseen"],
        estimates["test"],
        estimates["no cost"],
    ] == pytest.approx([1200, 1200, 1300])
    assert set(get_charge_estimates(spark, scoring_loads).values()) == {None}


def test_charge_model_fits_high_markup_despite_outlier(spark):
    charges = [*range(7900, 8100, 2), 80_000_000, None]
    loads = [load(load_id=f"L{n}", load_shipping_charged=n and str(n)) for n in charges]
    assert get_charge_estimates(spark, loads)["LNone"] == pytest.approx(8000, rel=0.001)


@pytest.mark.parametrize(("scale", "allowed"), [(0.001, 1.5), (0.01, 1.0), (0.1, 0.6)])
def test_forecast_error_relative_to_monthly_mean_baseline(
    spark, sample_dir, scale, allowed
):
    months = queries.forecast_commodity_demand(spark, sample_dir(scale)).collect()
    forecast_error = sum(
        abs(month.forecast_cases - float(month.actual_cases)) for month in months
    )
    baseline_error = sum(
        abs(month.baseline_cases - float(month.actual_cases)) for month in months
    )
    assert all(0 <= month.forecast_cases < math.inf for month in months)
    assert len(months) == 3 * len({month.commodity_id for month in months})
    assert forecast_error <= allowed * baseline_error


def make_monthly_demand(spark, **cases_by_commodity: list[float]):
    """Build monthly demand starting in January 2023, omitting months without sales."""
    rows = [
        {
            "commodity_id": name,
            "month": date(2023 + index // 12, index % 12 + 1, 1),
            "cases": Decimal(f"{cases:.4f}"),
        }
        for name, monthly_cases in cases_by_commodity.items()
        for index, cases in enumerate(monthly_cases)
        if cases
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_forecast_extrapolates_trend_and_seasonality_without_lookahead(spark):
    series = [
        1.01**month * (1000 + 400 * math.sin(month * math.pi / 6 + 1))
        for month in range(27)
    ]
    sales = make_monthly_demand(
        spark, Beet=[*series[:24], 10**9, 0, 0], Newcomer=[0] * 24 + [5]
    )
    with_actuals = demand.join_actuals(
        demand.forecast_demand(sales, TWO_YEARS, horizon=3), sales
    )
    rows = with_actuals.orderBy("forecast_month").collect()

    assert [row.forecast_cases for row in rows] == pytest.approx(series[24:], rel=1e-6)
    assert [row.actual_cases for row in rows] == [10**9, 0, 0]
    assert rows[0].baseline_cases == pytest.approx(mean(series[:24]))


def test_forecast_extrapolates_exponential_growth(spark):
    cases = [1000 * 3 ** (month / 12) for month in range(36)]
    forecasts = demand.forecast_demand(
        make_monthly_demand(spark, Beet=cases[:24]), TWO_YEARS, horizon=12
    )
    assert values(forecasts, "forecast_cases") == pytest.approx(cases[24:], rel=1e-6)


def test_history_covers_sales_period_and_ignores_outlier_dates(spark):
    sales = make_monthly_demand(spark, Beet=[1, 0, *[100] * 36, *[0] * 20, 2])
    assert demand.History.of_trade(sales) == demand.History(date(2023, 3, 1), 36)
    assert demand.History.of_trade(sales, as_of=date(2025, 3, 30)).months == 24
    assert demand.History.of_trade(sales.limit(0)).months == 12


def test_single_sale_is_not_treated_as_seasonality(spark):
    forecasts = demand.forecast_demand(
        make_monthly_demand(spark, Beet=[0, 240]), TWO_YEARS, horizon=12
    )
    assert values(forecasts, "forecast_cases") == pytest.approx([10] * 12)


def test_history_requires_at_least_twelve_months():
    with pytest.raises(ValueError, match="12 or more"):
        demand.History(date(2024, 1, 1), 11)


def test_readiness_is_assessed_per_month_for_next_season(spark):
    seasons = {
        "Beet": "Jun,Jul",
        "Leek": "Jun,Jul",
        "Okra": "Nov,Dec,Jan,Feb,Mar",
        "Plum": "any",
    }
    commodities = [
        commodity(commodity_id=name, seasonality_window=s)
        for name, s in seasons.items()
    ]
    autumn_peak = [
        100 + 50 * math.cos((month - 8.5) * math.pi / 6) for month in range(24)
    ]
    sales = make_monthly_demand(
        spark, Beet=[100] * 24, Leek=[100] * 24, Okra=[100] * 24, Plum=autumn_peak
    )
    plan = spark.sql(
        """VALUES ('Beet', DATE '2025-06-01', 60), ('Beet', DATE '2025-06-15', 40),
            ('Beet', DATE '2025-07-01', 100), ('Leek', DATE '2025-06-01', 200),
            ('Okra', DATE '2025-01-01', 999), (' okra', DATE '2025-11-01', 100),
            ('Okra', DATE '2025-12-01', 100), ('Okra', DATE '2026-01-01', 100),
            ('Okra', DATE '2026-02-01', 100), ('Okra', DATE '2026-03-01', 50)
            AS plan(commodity_id, harvest_month, planned_cases)"""
    )
    dim_commodity = make_warehouse(spark, commodity_reference=commodities).dim_commodity
    assessments = planting.assess_readiness(sales, plan, dim_commodity, TWO_YEARS)
    assert values(
        assessments, "commodity_id", "season_start", "season_end", "readiness"
    ) == [
        ("Beet", date(2025, 6, 1), date(2025, 7, 31), "Ready"),
        ("Leek", date(2025, 6, 1), date(2025, 7, 31), "Short"),
        ("Okra", date(2025, 11, 1), date(2026, 3, 31), "Tight"),
        ("Plum", date(2025, 7, 1), date(2025, 12, 31), "Short"),
    ]


def test_planting_readiness_returns_one_row_per_commodity(spark, sample_dir):
    rows = queries.planting_readiness(spark, sample_dir(0.01)).collect()
    assert len(rows) == len({row.commodity_id for row in rows}) > 0
    assert all(row.season_start >= date(2025, 3, 1) for row in rows)
    assert all(0 <= row.shortfall_cases <= row.forecast_cases for row in rows)
