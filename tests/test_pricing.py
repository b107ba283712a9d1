"""Tests for effective-dated price rules: validation, precedence and overlap detection."""

from datetime import date, timedelta

from coldlane import TableStore
from coldlane.pricing import dated_rules, matching
from coldlane.pricing.dated_warehouse import DatedPricingWarehouse
from coldlane.pricing.overlaps import overlapping_rules
from coldlane.sql_specs import SqlSpecs
from tests.builders import line, rule, table, values, make_warehouse
from tests.comparison import assert_same_table, run_sql


def make_staged_rules(spark, **overrides_by_key):
    rules = [
        rule(contract_price_key=key, **overrides)
        for key, overrides in overrides_by_key.items()
    ]
    return dated_rules.stage_rules(table(spark, "dated_contracts", rules))


def make_term(start, end, price="20"):
    return {
        "effective_date": start,
        "expiration_date": end,
        "contract_fob_price": price,
    }


def test_null_date_is_open_ended_but_unparseable_date_invalidates_rule(spark):
    rules = make_staged_rules(
        spark,
        open_ended=make_term(None, None),
        free=make_term("2024-01-01", "2024-01-01", "0"),
        untyped={"contract_type": None},
        unreadable=make_term("soon", None),
        inverted=make_term("2024-01-02", "2024-01-01"),
        negative={"contract_fob_price": "-1"},
        unscoped={"commodity_id": None},
        spot={"contract_type": " open market"},
    )
    valid_keys = values(rules.filter("is_clean = 1"), "contract_price_key")
    assert valid_keys == ["free", "open_ended", "untyped"]


def test_match_prefers_most_specific_tier_then_lowest_price_then_lowest_key(spark):
    rules = make_staged_rules(
        spark,
        own={"customer_id": "C1", "item_id": "P1", "customer_hq_id": None}
        | make_term("2024-03-01", "2024-03-05", "30"),
        item={"item_id": "P1", "commodity_id": None}
        | make_term("2024-03-01", "2024-03-06", "25"),
        dear=make_term(None, "2024-03-08", "22"),
        cheap_b=make_term("2024-03-01", "2024-03-07", "21"),
        cheap_a=make_term("2024-03-07", "2024-03-07", "21"),
    )
    lines = [
        line(sales_id=f"S{day}", check_out=f"3/{day}/2024 9:00") for day in range(5, 10)
    ]
    sales = make_warehouse(spark, order_lines=lines).fact_sales_order_line

    matched = matching.match_as_of_ship_date(sales, rules)
    assert values(
        matched, "sales_id", "tier_number", "contract_price_key", "total_variance"
    ) == [
        ("S5", 1, "own", -100),
        ("S6", 2, "item", -50),
        ("S7", 3, "cheap_a", -10),
        ("S8", 3, "dear", -20),
        ("S9", 4, None, None),
    ]
    assert (
        values(matching.match_ignoring_dates(sales, rules), "contract_price_key")
        == ["own"] * 5
    )


def test_dated_pricing_warehouse_matches_sql_spec(spark, messy_dir):
    expected = run_sql(SqlSpecs().standalone("contract_match_dated"), messy_dir)
    expected = expected.drop_columns("tier_number")
    sales = DatedPricingWarehouse.over(spark, messy_dir).fact_sales_order_line
    assert sales.dtypes == make_warehouse(spark).fact_sales_order_line.dtypes
    assert_same_table(sales.select(*expected.column_names), expected)


def test_price_timeline_splits_only_for_lower_priced_rule(spark):
    rules = make_staged_rules(
        spark,
        base=make_term("2024-01-01", None),
        offer=make_term("2024-03-01", "2024-03-31", "18"),
        dearer=make_term("2024-06-01", "2024-06-30", "25"),
    )
    timeline = matching.build_price_timeline(rules)
    assert values(timeline, "valid_from", "valid_to", "contract_price_key") == [
        (date(2024, 1, 1), date(2024, 2, 29), "base"),
        (date(2024, 3, 1), date(2024, 3, 31), "offer"),
        (date(2024, 4, 1), date(9999, 12, 31), "base"),
    ]


def test_overlaps_include_shared_days_and_exclude_adjacent_ranges(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(500)]
    renewals = {f"R{day}": make_term(str(day), str(day)) for day in days}
    rules = make_staged_rules(
        spark,
        **renewals,
        A=make_term("2024-01-02", "2024-01-03", "21"),
        elsewhere={"customer_id": "C1"},
    )
    assert values(
        overlapping_rules(rules), "key_a", "key_b", "overlap_days", "price_gap"
    ) == [
        ("A", "R2024-01-02", 1, -1),
        ("A", "R2024-01-03", 1, -1),
    ]


def test_expired_rules_are_archived(spark, tmp_path):
    rules = make_staged_rules(
        spark,
        past=make_term(None, "2024-05-31"),
        today=make_term("2024-06-01", "2024-06-01"),
        upcoming=make_term("2024-06-02", None),
    )
    store = TableStore(spark, str(tmp_path))
    contract_book = dated_rules.build_contract_book(
        rules, make_warehouse(spark), date(2024, 6, 1)
    )
    unexpired_rules = dated_rules.store_contract_book(contract_book, store)
    assert values(unexpired_rules, "contract_price_key", "date_status") == [
        ("today", "Active"),
        ("upcoming", "Future"),
    ]
    assert values(store.read(dated_rules.EXPIRED_TABLE), "contract_price_key") == [
        "past"
    ]
