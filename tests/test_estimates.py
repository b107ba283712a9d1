"""Tests for sketch-based estimates, checked against exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from coldlane.analytics import estimates, queries
from coldlane.sql_specs import SqlSpecs
from tests.builders import line, values, make_warehouse
from tests.comparison import run_sql

SPECS = SqlSpecs()


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, sample_dir, messy_dir):
    return sample_dir(0.01) if request.param == "sample" else messy_dir


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT ifnull(strftime(ship_date, '%Y-%m'), 'ALL') AS period_label, count(*) AS lines,
            [count(DISTINCT customer_id), count(DISTINCT sales_id), count(DISTINCT load_id)]
                AS reach
        FROM ({SPECS.standalone("stg_sales_order_line")})
        WHERE year(ship_date) BETWEEN 2020 AND 2030
        GROUP BY ROLLUP (strftime(ship_date, '%Y-%m'))""",
        data_dir,
    ).to_pylist()
    estimated = {
        row[0]: row[1:]
        for row in queries.approx_monthly_reach(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for period in exact:
        n_lines, *distinct_counts = estimated[period["period_label"]]
        assert n_lines == period["lines"]
        assert distinct_counts == pytest.approx(period["reach"], rel=0.05, abs=2)


def test_distinct_counts_include_empty_strings_exclude_nulls_and_always_have_total(
    spark,
):
    def estimate_counts(*lines):
        result_df = estimates.estimate_monthly_distinct_counts(
            make_warehouse(spark, order_lines=lines).typed_lines
        )
        return values(result_df, *result_df.columns)

    assert estimate_counts(line(ship_to="", load_id=None)) == [
        ("2024-03", 1, 1, 1, 0),
        ("ALL", 1, 1, 1, 0),
    ]
    assert estimate_counts(line(check_out="3/5/2044 7:03")) == [("ALL", 0, 0, 0, 0)]


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    exact = run_sql(
        f"""SELECT commodity_id, calendar_year, list(actual_fob ORDER BY actual_fob) AS prices
        FROM ({SPECS.standalone("calendar_sales")}) WHERE commodity_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    ).to_pylist()
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_price_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for commodity, year, prices in (group.values() for group in exact):
        n_lines, min_price, *quantiles, max_price = estimated[commodity, year]
        assert (n_lines, min_price, max_price) == (len(prices), prices[0], prices[-1])
        for probability, price in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert price in prices
            assert bisect_left(prices, price) / n_lines <= probability + 0.01
            assert bisect_right(prices, price) / n_lines >= probability - 0.01


def test_quantiles_preserve_decimal_precision_of_extreme_prices(spark):
    prices = ["-999999999999.999999", "0.000001", "999999999999.999999"]
    lines = [line(sales_id=price, fob_post_adj=price) for price in prices]
    result_df = estimates.estimate_price_quantiles(
        make_warehouse(spark, order_lines=lines).commodity_lines
    )
    assert values(result_df, "p10_fob", "p50_fob", "p90_fob") == [
        tuple(map(Decimal, prices))
    ]


def test_median_distinguishes_decimals_that_round_to_same_double(spark):
    prices = [
        "1",
        *(f"123456789012.34567{digit}" for digit in (7, 8, 9)),
        "999999999999",
    ]
    lines = [line(sales_id=price, fob_post_adj=price) for price in prices]
    result_df = estimates.estimate_price_quantiles(
        make_warehouse(spark, order_lines=lines).commodity_lines
    )
    assert values(result_df, "p50_fob") == [Decimal("123456789012.345678")]
