"""Tests for analysis and audit queries on a small synthetic dataset with hand-computed results."""

from collections import Counter
from datetime import date
from functools import partial

import pytest

from coldlane.catalog import QUERIES
from coldlane.quality.reconciliation import reconcile
from tests.builders import (
    customer,
    line,
    load,
    product,
    rule,
    sheet_price,
    translation,
    values,
    make_warehouse,
    write_inputs,
)
from tests.comparison import run_in_background

JUNE, JANUARY = "6/10/2024 8:00", "1/10/2025 8:00"
TABLES = {
    "order_lines": [
        line(sales_id="at contract"),
        line(sales_id="no price", ship_to="C2", qty=30, fob_post_adj="25"),
        line(
            sales_id="undercut",
            load_id="L2",
            check_out=JUNE,
            qty=100,
            fob_post_adj="18",
        ),
        line(sales_id="stranger", load_id="L2", ship_to="C9", check_out=JUNE, qty=25),
        line(
            sales_id="unmapped",
            load_id="L9",
            item_id="P2",
            check_out=JANUARY,
            qty="2.5",
        ),
        line(sales_id="dirty", qty=0),
    ],
    "freight_loads": [
        load(),
        load(
            load_id="L2",
            ship_date="2024-06-10",
            load_shipping_charged="600",
            load_pallets=10,
        ),
        load(load_id="L3", ship_date="2024-06-11", load_pallets=22),
    ],
    "customer_reference": [
        customer(),
        customer(customer_id="C2", customer_hq_id="Bolt", customer_hq_name="Bolt"),
        customer(customer_id="C3", customer_status="Prospect"),
    ],
    "product_master": [product(), product(item_id="P2")],
    "contract_prices": [
        sheet_price(),
        sheet_price(
            customer_hq="BOLT", customer_program_status="Open Market", batch_id="1"
        ),
        sheet_price(customer_hq="BOLT", contract_fob="22"),
        sheet_price(customer_hq="Nobody"),
    ],
    "code_translations": [
        translation(),
        translation(source_text="BOLT", canonical_name="Bolt"),
        translation(source_text="BEETS", code_kind="COMMODITY", canonical_name="Beet"),
    ],
    "dated_contracts": [
        rule(),
        rule(
            contract_price_key="K2",
            effective_date="2024-12-31",
            expiration_date="2025-06-30",
        ),
        rule(
            contract_price_key="K3",
            customer_id="C1",
            item_id="P1",
            contract_fob_price="19",
            effective_date="2024-06-01",
        ),
    ],
}

# Query name -> space-separated columns to compare, followed by all expected rows.
EXPECTED = {
    "pricing_result_summary": (
        "customer_hq_id calendar_month pricing_result revenue total_variance",
        (None, 6, "No Contract Match", 500, None),
        ("Acme", 1, "No Contract Match", 50, None),
        ("Acme", 3, "At Contract", 200, 0),
        ("Acme", 6, "Unfavorable", 1800, -200),
        ("Bolt", 3, "No Contract Match", 750, None),
    ),
    "contract_match_rate": (
        "customer_id eligible_lines match_rate unmatched_revenue overall_match_rate",
        ("C1", 3, 2 / 3, 50, 0.5),
        ("C2", 1, 0, 750, 0.5),
    ),
    "on_target_rating": (
        "entity_id line_count matched_lines on_target_lines rating",
        ("C1", 3, 2, 1, "Fair"),
        ("C2", 1, 0, 0, "No Contract"),
        ("L1", 2, 1, 1, "Excellent"),
        ("L2", 2, 1, 0, "Below Target"),
        ("L9", 1, 0, 0, "No Contract"),
    ),
    "customer_period_windows": (
        "customer_id period_name line_count revenue",
        *(
            ("C1", period, 1, 50)
            for period in ("YTD", "Rolling4Weeks", "Rolling8Weeks")
        ),
    ),
    "price_adjustment_summary": (
        "calendar_month lowered_lines raised_lines gross_revenue adjustment_amount",
        (1, 0, 0, 50, 0),
        (3, 0, 1, 800, 150),
        (6, 1, 0, 2500, -200),
    ),
    "load_watch_list": (
        "load_id band freight_exception pallet_shortfall",
        ("L2", "Underutilized", "Freight Loss", 14),
        ("L3", "Full", None, 2),
    ),
    "load_profitability": (
        "load_id coverage customer_count cost_per_case combined_margin",
        ("L1", "Both", 2, 20, 200),
        ("L2", "Both", 2, 6.4, -400),
        ("L3", "FreightOnly", 0, None, 200),
        ("L9", "SalesOnly", 1, None, None),
    ),
    "hq_pallets_per_load": (
        "customer_hq_id calendar_month load_count shared_loads avg_pallets",
        ("Acme", 3, 1, 1, 24),
        ("Acme", 6, 1, 0, 10),
        ("Bolt", 3, 1, 1, 24),
    ),
    "shared_load_groups": (
        "ship_to group_id group_size group_loads own_loads",
        ("C1", "C1", 3, 3, 3),
        ("C2", "C1", 3, 3, 1),
        ("C9", "C1", 3, 3, 1),
    ),
    "delivery_lane_costs": (
        "customer_id customer_hq_name city shared_loads avg_pallets"
        " allocated_cost allocated_margin",
        ("C1", "Acme", "Town", 2, 17, 200 + 640, 50 - 160),
        ("C2", "Bolt", None, 1, 24, 600, 150),
        ("C9", "Unknown", None, 1, 10, 160, -40),
    ),
    "commodity_fiscal_rollup": (
        "fiscal_year fiscal_quarter customer_count revenue rollup_level",
        *(
            (*quarter, level)
            for quarter in ((2024, 2, 2, 950), (2024, 3, 1, 1800), (2025, 2, 1, 50))
            for level in ("commodity", "group", "category", "total")
        ),
    ),
    "commodity_season_sales": (
        "season cases revenue total_variance avg_actual_fob",
        ("OffPeak", 40, 950, 0, 23.75),
        ("Peak", 125, 2300, -200, 18.4),
    ),
    "commodity_group_assortment": (
        "commodity_group item_count revenue",
        ("Roots", 1, 3250),
    ),
    "customer_fiscal_statement": (
        "customer_id fiscal_period fytd_revenue recent_negative_variance_lines",
        *(("C1", period, 200, 0) for period in (6, 7, 8)),
        *(("C1", period, 2000, int(period < 12)) for period in (9, 10, 11, 12)),
        *(("C1", period, 0, 0) for period in (1, 2, 3)),
        ("C1", 4, 50, 0),
        *(("C2", period, 750, 0) for period in range(6, 13)),
        *(("C2", period, 0, 0) for period in range(1, 5)),
    ),
    "contract_tier_mix": (
        "customer_id fiscal_period tier1_lines tier3_lines total_variance unmatched_revenue",
        ("C1", 4, 0, 0, None, 50),
        ("C1", 6, 0, 1, 0, 0),
        ("C1", 9, 1, 0, -100, 0),
        ("C2", 6, 0, 0, None, 750),
    ),
    "contract_overlap_counts": (
        "contract_price_key overlapping_rules",
        *{"K1": 1, "K2": 1, "K3": 0}.items(),
    ),
    "legacy_sales_fact": (
        "ship_date revenue total_variance",
        (date(2023, 3, 15), 200, 0),
    ),
    "line_quality_profile": (
        "attribute_value row_count clean_rows invalid_quantity_rows clean_revenue",
        ("0", 1, 0, 1, None),
        ("1", 5, 5, 0, 3300),
        ("Contract", 6, 5, 1, 3300),
        ("Dlv", 6, 5, 1, 3300),
    ),
    "freight_status_profile": (
        "mode_clean load_rows charged cost",
        ("Delivered", 2, 1600, 1600),
        ("Unknown", 1, 1000, 800),
    ),
    "contract_translation_audit": (
        "raw_text canonical_name row_count unmapped_rows duplicate_rows clean_rows",
        ("ACME", "Acme", 1, 0, 0, 1),
        ("BOLT", "Bolt", 2, 0, 2, 0),
        ("Nobody", None, 1, 1, 0, 0),
        ("Beets", "Beet", 4, 0, 2, 1),
    ),
    "contract_duplicate_audit": (
        "customer_hq_id listings applied_fob line_count exposure",
        ("Bolt", 2, None, 1, 60),
    ),
    "commodity_coverage_audit": (
        "attribute_value row_count unmapped_rows clean_rows",
        (None, 1, 1, 0),
        ("Beet", 1, 0, 1),
        ("CASE", 2, 1, 1),
    ),
    "customer_master_audit": (
        "customer_status customer_count clean_rows invalid_status_rows",
        ("CONTRACT", 2, 2, 0),
        ("PROSPECT", 1, 0, 1),
    ),
    "orphan_key_audit": (
        "check_name orphan_value row_count",
        ("line_customer", "C9", 1),
        ("line_load", "L9", 1),
        ("load_without_lines", "L3", 1),
    ),
    "incomplete_member_audit": (
        "finding member_id line_count revenue",
        ("commodity_defaulted", "P2", 1, 50),
        ("status_defaulted", "C3", 0, 0),
    ),
    "missing_contract_gaps": (
        "customer_hq_id commodity_id unpriced_revenue avg_actual_fob",
        ("Acme", None, 50, 20),
        ("Bolt", "Beet", 750, 25),
    ),
    "fiscal_calendar_coverage": (
        "days_with_lines days_with_loads one_sided_days line_count",
        (1, 1, 0, 3),
        (1, 2, 1, 2),
        (1, 0, 1, 1),
        *[(0, 0, 0, 0)] * 41,
    ),
    "exception_impact_bands": (
        "exception_type impact_band total_impact impact_share",
        ("NEGATIVE_FOB_VARIANCE", "Medium", -200, 1),
        ("NEGATIVE_FREIGHT_MARGIN", "Medium", -200, 1),
    ),
    "batch_quality_score": (
        "high_count medium_count total_impact",
        (1, 0, 0),
        (7, 1, -400),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = write_inputs(tmp_path_factory.mktemp("example"), **TABLES)
    yield from run_in_background(request, lambda name: QUERIES[name](spark, input_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(name, results):
    columns, *expected = EXPECTED[name]
    rows = results[name,].result().select(columns.split()).to_pylist()
    assert Counter(tuple(row.values()) for row in rows) == Counter(expected)


def test_reconciliation_checks_detect_corruption_in_each_layer(spark):
    warehouse = make_warehouse(spark, order_lines=[line(fob_post_adj="19")])
    sales_table = "fact_sales_order_line"
    corruptions = {
        "stg_sales_order_line": lambda df: df.union(df),
        "stg_load_freight": lambda df: df.union(df),
        "dim_shipto": lambda df: df.filter("ship_to_key > 0"),
        sales_table: lambda df: df.union(df).withColumn(
            "excess_sales_profit", df.revenue
        ),
        "fact_load_freight": lambda df: df.limit(0),
        "calc_customer_performance": lambda df: df.withColumn(
            "revenue", df.revenue + 1
        ),
        "exc_master": lambda df: df.limit(0),
    }
    for name in corruptions:
        warehouse.share(name)
    assert values(reconcile(warehouse), "status") == ["PASS"] * 8

    for name, corrupt in corruptions.items():
        warehouse.attach(name, partial(corrupt, warehouse.get(name)))
    assert values(reconcile(warehouse), "status") == ["INVESTIGATE"] * 8
