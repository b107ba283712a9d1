"""Generate small, deliberately corrupted synthetic input tables for tests.

IDs are sampled from short lists to produce duplicate keys and join matches. Values target the
business rule thresholds, and are occasionally replaced with a null, a blank or a malformed variant.
"""

import math
import random
from datetime import date, timedelta

from tests.builders import BUILDERS, translation

HQS = ["Acme", "Börse, Inc.", 'The "Barn"', "UNKNOWN"]
COMMODITIES = ["Beet", "Mâche", "Plum", "Okra", "𠮷 Leek"]
CUSTOMERS = [f"C{number:02d}" for number in range(24)] + [
    "UNKNOWN",
    "Acme",
    "007",
    "ｚ",
    "😀",
]
ITEMS = [f"P{number}" for number in range(20)] + ["UNKNOWN", "NULL", "FEE"]
LOADS = [f"L{number}" for number in range(260)] + ["UNKNOWN", "NULL"]
BATCHES = [
    "2023-06-05 06:00:00",
    "2024-01-01 06:00:00",
    "2024-08-05 06:00:00",
    "2025-01-27",
]
STATUSES = ["Contract"] * 6 + [
    "Commit",
    "OpenMarket",
    "Open Market",
    "Prospect",
    "unknown",
]
DAYS = [date(2024, 9, 28) + timedelta(days) for days in range(0, 118, 2)] + [
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2024, 2, 29),
    date(2024, 11, 24),
    date(2024, 12, 22),
    date(2025, 1, 1),
    date(2025, 1, 21),
    date(2031, 1, 1),
    date(1500, 3, 1),
]

PRICES = "20 20.0000004 19.9999995 19 19. +21.5 10 .5 0 -3 20.000001".split()
BAD_NUMBERS = [
    "#N/A",
    "$12.5",
    "1e1",
    "1,5",
    "1.2.3",
    ".",
    "-",
    "20\n",
    "\t20",
    str(10**12),
    "٣",
]
TIMES = ["1/5/2024 9:00", "01/05/2024 09:00", "12/31/2023 23:59"]
BAD_TIMES = [
    "2/30/2024 1:00",
    "3/5/2024",
    "3/5/2024 7:03:00",
    "3/5/24 7:03",
    "3/5/2024 24:00",
]
BAD_DATES = [
    "2024",
    "2024-3",
    "2024-02-30",
    "TBD",
    "3/5/2024",
    "2024-03-05T10:00",
    "2024-3-5 noon",
]
CHARGES = ["1000", "$1,000.00", "($1,000)", "2000.00005", "0", "$ -", "2.450.00"]
COSTS = [
    "850",
    "950",
    "1000",
    "1100",
    "1100.01",
    "1500",
    "3000",
    "$3,000.01",
    "0",
    "TBD",
]
PALLETS = ["24", "24", "22", "21.99", "18", "17.99", "24.01", "0", "-1"]
QUANTITIES = ["1", "10", "100", "100.01", "1000", "1000.0001", "0.3333", "0", "-5"]


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_replace(value, replacements: list):
        return pick(replacements) if rng.random() < 0.08 else value

    def maybe_corrupt(column: str, value):
        if column == "batch_id" or rng.random() > 0.04:
            return value
        is_text = isinstance(value, str) and column not in ("qty", "load_pallets")
        return (
            pick([None, None, "", " ", f" {value} ", value.swapcase()])
            if is_text
            else None
        )

    def generate_rows(table_name: str, count: int, factory) -> list[dict]:
        rows = [BUILDERS[table_name](**factory()) for _ in range(count)]
        for row in rows:
            row.update({"batch_id": pick(BATCHES)} if "batch_id" in row else {})
            row.update(
                {column: maybe_corrupt(column, value) for column, value in row.items()}
            )
        return rows + rng.choices(rows, k=count // 30)

    def make_sales_line():
        day = pick(DAYS)
        return {
            "sales_id": f"S{rng.randrange(12)}",
            "load_id": pick(LOADS[10:]),
            "ship_to": maybe_replace(pick(CUSTOMERS), ["C99"]),
            "hq_name": pick(HQS),
            "customer_program_status": pick(STATUSES),
            "item_id": maybe_replace(pick(ITEMS), ["P99"]),
            "check_out": maybe_replace(
                f"{day.month}/{day.day}/{day.year} 23:59", BAD_TIMES
            ),
            "qty": pick(QUANTITIES),
            "fob_post_adj": maybe_replace(pick(PRICES), BAD_NUMBERS),
            "price": pick([19, 20, 21]),
            "mode_of_delivery": pick(
                ["Dlv", "PUP", "PUP", "Rail", None, None, None, None]
            ),
            "product_name": maybe_replace(
                "Beets", ['2" size,\n"iced"', "back\\slash\\", "a\r\nb", "#1"]
            ),
        }

    def make_freight_load():
        return {
            "load_id": pick(LOADS),
            "carrier_name": pick(["Swift", "Élan", "UNKNOWN", "able"]),
            "ship_date": maybe_replace(pick(DAYS).isoformat(), BAD_DATES),
            "load_shipping_charged": pick(CHARGES),
            "load_shipping_cost": pick(COSTS),
            "load_pallets": pick(PALLETS),
        }

    def make_price_rule():
        start = pick(DAYS)
        end = start + timedelta(pick([-1, 0, 1, 2, 30, 400]))
        return {
            "contract_price_key": f"K{rng.randrange(1500)}",
            "customer_id": pick([None, None, pick(CUSTOMERS[:6])]),
            "customer_hq_id": pick([None, *HQS]),
            "item_id": pick([None, pick(ITEMS[:6])]),
            "commodity_id": pick([None, *COMMODITIES[:3]]),
            "contract_fob_price": maybe_replace(pick(PRICES), BAD_NUMBERS),
            "effective_date": maybe_replace(
                start.isoformat(), [None] * 4 + BAD_DATES + ["0001-01-01"]
            ),
            "expiration_date": maybe_replace(
                end.isoformat(), [None] * 4 + BAD_DATES + ["9999-12-31"]
            ),
            "contract_type": pick(STATUSES),
        }

    def make_factory(**options):
        return lambda: {column: pick(choices) for column, choices in options.items()}

    flags = ["Y", "Y", "Y", "N", "y", None]
    serial_dates = [
        45000.5,
        45001.5,
        45000.75,
        -0.5,
        -693593.0,
        -693594.0,
        2958465.5,
        1e300,
        math.nan,
    ]
    seasonality_windows = [
        "Oct,Nov",
        "dec, JAN ,Dec",
        "year round",
        "October",
        "",
        None,
    ]
    table_specs = {
        "order_lines": (1500, make_sales_line),
        "freight_loads": (220, make_freight_load),
        "dated_contracts": (400, make_price_rule),
        "legacy_order_lines": (
            60,
            make_factory(ship_to=CUSTOMERS, check_out=serial_dates),
        ),
        "customer_reference": (
            60,
            make_factory(
                customer_id=CUSTOMERS,
                customer_hq_id=HQS,
                customer_status=STATUSES,
                active_flag=flags,
            ),
        ),
        "shipto_reference": (
            40,
            make_factory(ship_to_id=CUSTOMERS, city=HQS, active_flag=flags),
        ),
        "contract_prices": (
            60,
            make_factory(
                customer_hq=[*HQS, "Nobody", "Beet"],
                commodity=[*COMMODITIES, "Acme"],
                contract_fob=[
                    "$20.00",
                    "20",
                    "-$20",
                    "19.5",
                    "market",
                    "$14.00 - $16.00",
                ],
                customer_program_status=STATUSES,
            ),
        ),
        "product_master": (
            45,
            make_factory(
                item_id=ITEMS,
                unit_of_measure=["CASE", "lb", "Bin"],
                active_flag=flags,
                weight_per_case=["22", "22 lb", "1000000", "0.00005"],
            ),
        ),
        "commodity_mapping": (
            45,
            make_factory(item_id=ITEMS, commodity_id=[*COMMODITIES, "Unknown"]),
        ),
        "non_produce_items": (
            4,
            make_factory(item_id=["fee ", "FEE", "p19", "P99", None]),
        ),
        "commodity_reference": (
            9,
            make_factory(
                commodity_id=[*COMMODITIES[:4], "UNKNOWN", None],
                commodity_group=["Roots", " Leaves", " ", None],
                commodity_category=["Vegetable", None],
                seasonality_window=seasonality_windows,
                active_flag=flags,
            ),
        ),
        "exception_decisions": (
            600,
            make_factory(
                exception_id=[f"NFM-{load}" for load in LOADS]
                + ["DQ-INVALID_QUANTITY-S1"] * 20,
                status=[
                    "OPEN",
                    "IN_REVIEW",
                    "SUPPRESSED",
                    "ESCALATED",
                    "RESOLVED",
                    "In Review",
                ],
                decided_at=TIMES * 9 + BAD_TIMES,
                resolver=["pat", "sam", "kim"],
            ),
        ),
    }
    tables = {
        name: generate_rows(name, count, factory)
        for name, (count, factory) in table_specs.items()
    }
    decisions = enumerate(tables["exception_decisions"])
    tables["exception_decisions"] = [
        row | {"decision_id": index} for index, row in decisions
    ]
    tables["code_translations"] = [
        translation(source_text=name.upper(), code_kind=kind, canonical_name=name)
        for kind, names in (("HQ", HQS), ("COMMODITY", COMMODITIES))
        for name in names
    ]
    return tables
