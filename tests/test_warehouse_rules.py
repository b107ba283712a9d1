"""Tests for business rules from staging to reports, using hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from coldlane import Policy
from coldlane.warehouse import calculations
from tests.builders import (
    customer,
    exclusion,
    line,
    load,
    mapping,
    product,
    sheet_price,
    values,
    make_warehouse,
)
from tests.comparison import assert_same_table
from tests.messy_inputs import generate_messy_tables


@pytest.mark.parametrize(
    "name",
    ["stg_sales_order_line", "stg_load_freight", "dim_shipto", "fact_sales_order_line"],
)
def test_ranks_and_keys_are_independent_of_input_order(spark, name):
    tables = generate_messy_tables(seed=2)
    reordered = {table: rows[::-1] for table, rows in tables.items()}
    assert_same_table(
        *(make_warehouse(spark, **inputs).get(name) for inputs in (tables, reordered))
    )


def test_all_duplicate_lines_are_flagged_and_complete_row_ranks_first(spark):
    lines = [
        line(check_out="pending"),
        line(),
        line(sales_id="S2"),
        line(sales_id=None),
    ]
    warehouse = make_warehouse(spark, order_lines=lines)
    staged_df = warehouse.stg_sales_order_line
    assert values(
        staged_df, "line_key", "dedup_rank", "missing_ship_date", "is_clean"
    ) == [
        ("NULL|L1|P1", 1, 0, 0),
        ("S1|L1|P1", 1, 0, 0),
        ("S1|L1|P1", 2, 1, 0),
        ("S2|L1|P1", 1, 0, 1),
    ]
    assert values(warehouse.fact_sales_order_line, "sales_id") == ["S2"]


def test_revenue_requires_positive_quantity_but_allows_negative_price(spark):
    lines = [
        line(sales_id="A", fob_post_adj="#N/A", price=18),
        line(sales_id="B", fob_post_adj="-2", customer_program_status="Other"),
        line(sales_id="C", qty=-1),
        line(sales_id="D", fob_post_adj=None, price=None),
    ]
    staged_df = make_warehouse(spark, order_lines=lines).stg_sales_order_line
    assert values(staged_df, "sales_id", "revenue", "is_clean") == [
        ("A", 180, 1),
        ("B", -20, 1),
        ("C", None, 0),
        ("D", None, 0),
    ]


def test_freight_status_margin_and_clean_flag_depend_on_delivery_mode(spark):
    modes = {"mixed": ["PUP", "Dlv"], "pickup": [" pup ", None], "unknown": ["Rail"]}
    charges = {"billed": "$1,000", "blank": None, "zero": "0"}
    lines = [
        line(load_id=f"{mode_label} {charge_label}", mode_of_delivery=mode)
        for mode_label in modes
        for mode in modes[mode_label]
        for charge_label in charges
    ]
    loads = [
        load(load_id=f"{mode_label} {charge_label}", load_shipping_charged=charge)
        for mode_label in modes
        for charge_label, charge in charges.items()
    ]
    staged_df = make_warehouse(
        spark, order_lines=lines, freight_loads=loads
    ).stg_load_freight
    assert values(staged_df, "load_id", "freight_status", "margin", "is_clean") == [
        ("mixed billed", "Freight Charged (DLV)", 200, 1),
        ("mixed blank", "Missing (Null)", None, 0),
        ("mixed zero", "Missing Freight (DLV)", None, 0),
        ("pickup billed", "FOB with Freight (Review)", None, 1),
        ("pickup blank", "Missing (Null)", None, 1),
        ("pickup zero", "Valid Zero (FOB)", None, 1),
        ("unknown billed", "Review", 200, 1),
        ("unknown blank", "Missing (Null)", None, 0),
        ("unknown zero", "Review", None, 0),
    ]


def test_utilization_bands(spark):
    pallets = [None, "0", "17.99", "18", "21.99", "22", "24.01"]
    loads = [
        load(load_id=f"L{n}", load_pallets=count) for n, count in enumerate(pallets)
    ]
    staged_df = make_warehouse(spark, freight_loads=loads).stg_load_freight
    assert values(staged_df, "load_id", "band", "overfilled", "is_clean") == [
        ("L0", "UNKNOWN", 0, 0),
        ("L1", "Underutilized", 0, 1),
        ("L2", "Underutilized", 0, 1),
        ("L3", "Partial", 0, 1),
        ("L4", "Partial", 0, 1),
        ("L5", "Full", 0, 1),
        ("L6", "Full", 1, 1),
    ]


def test_contract_deduplication_prefers_earliest_priced_row(spark):
    prices = [
        sheet_price(contract_fob="market", batch_id="1"),
        sheet_price(contract_fob="$25", customer_hq=" acme ", batch_id="2"),
        sheet_price(contract_fob="$15", batch_id="3"),
        sheet_price(contract_fob="$10", commodity="Acme"),
    ]
    staged_df = make_warehouse(spark, contract_prices=prices).stg_contract_pricing
    assert values(
        staged_df, "contract_price_key", "dedup_rank", "contract_fob", "is_clean"
    ) == [
        ("Acme|Beet", 1, 25, 1),
        ("Acme|Beet", 2, 15, 0),
        ("Acme|Beet", 3, None, 0),
        ("Acme|NULL", 1, 10, 0),
    ]


def test_duplicate_item_lookup_keys_do_not_fan_out_sales(spark):
    warehouse = make_warehouse(
        spark,
        order_lines=[line(), line(item_id=" fee"), line(item_id="P9")],
        product_master=[product(), product(item_id="p1"), product(item_id="FEE")],
        commodity_mapping=[mapping(commodity_id=" unknown"), mapping(item_id=" p1 ")],
        non_produce_items=[exclusion(), exclusion(item_id="fee")],
    )
    assert values(
        warehouse.fact_sales_order_line, "item_id", "product_key", "match_tier"
    ) == [
        ("P1", 2, "Tier3_HQCommodity"),
        ("P9", -1, "NoMatch"),
    ]


def test_hq_comes_from_customer_master_and_default_member_never_matches(spark):
    lines = [line(hq_name="Old name"), line(sales_id="S2", ship_to="UNKNOWN")]
    sales_df = make_warehouse(spark, order_lines=lines).fact_sales_order_line
    assert values(sales_df, "customer_key", "status_code", "contract_fob") == [
        (-1, None, None),
        (1, "CONTRACT", 20),
    ]


def test_sale_at_contract_price_has_zero_variance_with_fractional_quantity(spark):
    warehouse = make_warehouse(
        spark,
        order_lines=[line(qty="3.3333", fob_post_adj="20.1")],
        contract_prices=[sheet_price(contract_fob="20.10")],
    )
    sales_df = warehouse.fact_sales_order_line
    assert values(sales_df, "total_variance", "negative_variance") == [(0, 0)]


def test_loss_at_threshold_gets_lower_impact_band(spark):
    expected_bands = ["Low", "Medium", "Medium", "High", "High", "Critical"]
    quantities = ["100", "100.01", "1000", "1000.01", "10000", "10000.01"]
    costs = ["1100", "1100.01", "1500", "1500.01", "3000", "3000.01"]
    warehouse = make_warehouse(
        spark,
        order_lines=[
            line(sales_id=qty, qty=qty, fob_post_adj="19") for qty in quantities
        ],
        freight_loads=[load(load_id=cost, load_shipping_cost=cost) for cost in costs],
    )
    pricing = values(warehouse.exc_negative_fob_variance, "qty", "impact_band")
    freight = values(warehouse.exc_negative_freight_margin, "cost", "impact_band")
    assert (
        [band for _, band in pricing] == [band for _, band in freight] == expected_bands
    )


def test_calendar_flags_ignore_out_of_range_year(spark):
    lines = [line(check_out="1/20/2025 9:00"), line(check_out="1/20/2045 9:00")]
    calendar_df = make_warehouse(spark, order_lines=lines).dim_date
    counts_df = calendar_df.selectExpr(
        "count(*)", "sum(is_ytd)", "sum(is_rolling_4_weeks)", "sum(is_rolling_8_weeks)"
    )
    assert tuple(counts_df.first()) == (4019, 20, 29, 57)
    year_end_df = calendar_df.filter("date_key IN (20241229, 20241230)")
    assert values(
        year_end_df, "calendar_date", "day_of_week", "week_of_year", "quarter_label"
    ) == [
        (date(2024, 12, 29), 0, 52, "Q4 2024"),
        (date(2024, 12, 30), 1, 1, "Q4 2024"),
    ]


def test_freight_is_unallocated_for_unknown_customers_and_out_of_range_dates(spark):
    warehouse = make_warehouse(
        spark,
        customer_reference=[customer(), customer(customer_id="C2")],
        order_lines=[
            line(qty=10),
            line(sales_id="S2", ship_to="C2", qty=40),
            line(sales_id="S3", ship_to="nobody", qty=30),
            line(sales_id="S4", check_out="3/5/2044 7:03", qty=20),
            line(load_id="not billed"),
        ],
    )
    alloc_df = calculations.freight_allocation(
        warehouse.fact_sales_order_line, warehouse.clean_loads
    )
    assert values(alloc_df, "customer_id", "load_cases", "allocated_margin") == [
        ("C1", 100, 20.0),
        ("C2", 100, 80.0),
    ]


def test_carrier_tier_thresholds_are_inclusive(spark):
    carrier_stats = {
        "A": ("850", 16),
        "B": ("850.01", 16),
        "C": ("950", 13),
        "D": ("950", 12),
    }
    loads = [
        load(
            load_id=f"{carrier}{index}",
            carrier_name=carrier,
            load_shipping_cost=cost,
            load_pallets=18 if index < well_utilized_count else 17,
        )
        for carrier, (cost, well_utilized_count) in (
            carrier_stats | {"E": ("1000.01", 20)}
        ).items()
        for index in range(20)
    ]
    report_df = make_warehouse(spark, freight_loads=loads).rpt_freight_performance
    assert dict(values(report_df, "carrier_id", "performance_tier")) == {
        "A": "Strong",
        "B": "Adequate",
        "C": "Adequate",
        "D": "At_Risk",
        "E": "Negative",
    }


def test_month_over_month_change_uses_previous_month_with_sales(spark):
    prices = {1: "0", 2: "10", 5: "15"}
    lines = [
        line(sales_id=f"S{month}", check_out=f"{month}/1/2024 9:00", fob_post_adj=price)
        for month, price in prices.items()
    ]
    report_df = make_warehouse(spark, order_lines=lines).rpt_executive_summary
    assert values(
        report_df, "calendar_month", "revenue_change", "variance_change", "load_count"
    ) == [
        (1, None, None, None),
        (2, None, 0.5, None),
        (5, 0.5, 0.5, None),
    ]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (Policy(), [("C1", 200)]),
        (Policy(recent_months_cross_year=True), [("C1", 600)]),
        (Policy(accept_spaced_open_market=True), [("C1", 200), ("C2", None)]),
    ],
)
def test_policy_controls_scorecard_eligibility_and_lookback_window(
    spark, policy, expected
):
    days = ["10/31/2024", "11/1/2024", "12/1/2024", "1/1/2025"]
    warehouse = make_warehouse(
        spark,
        policy,
        customer_reference=[
            customer(),
            customer(customer_id="C2", customer_status="Open Market"),
        ],
        order_lines=[
            line(ship_to="C2"),
            *(line(sales_id=d, check_out=f"{d} 9:00") for d in days),
        ],
    )
    assert (
        values(warehouse.rpt_customer_scorecard, "customer_id", "recent_revenue")
        == expected
    )


def test_load_counts_once_per_ship_to_and_percentage_rounds_half_up(spark):
    loads = [load(load_id=f"L{n}", load_pallets=24 if n == 1 else 8) for n in range(16)]
    lines = [line(load_id=row["load_id"]) for row in loads] + [
        line(sales_id="S2", ship_to="c1 ")
    ]
    warehouse = make_warehouse(spark, order_lines=lines, freight_loads=loads)
    shared_load_df = warehouse.rpt_load_efficiency_by_shipto.filter("load_id = 'L1'")
    assert values(
        shared_load_df, "allocated_cost", "total_loads", "pct_full_loads"
    ) == [(400.0, 16, Decimal("6.3"))]


def test_exception_queue_ranks_largest_loss_first_and_ties_share_rank(spark):
    warehouse = make_warehouse(
        spark,
        order_lines=[
            line(fob_post_adj="19"),
            *[line(sales_id=None)] * 2,
            line(item_id="P2"),
        ],
        product_master=[product(), product(item_id="P2")],
        freight_loads=[load(load_shipping_cost="1300")],
    )
    assert values(
        warehouse.rpt_exception_open, "queue_rank", "exception_id", "secondary_id"
    ) == [
        (1, "NFM-L1", "Swift"),
        (2, "NFV-S1|L1|P1", "C1"),
        (3, "DQ-DUPLICATE_SALES_LINE_KEY-", "|L1|P1"),
        (3, "DQ-DUPLICATE_SALES_LINE_KEY-", "|L1|P1"),
        (5, "MCP-S1|L1|P2", "C1"),
    ]
