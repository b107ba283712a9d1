"""The ten phases of a warehouse run and the tables that each one writes."""

from enum import IntEnum


class Phase(IntEnum):
    """The phases in execution order. Each depends only on tables written by earlier phases."""

    CREATE = 1
    LOAD = 2
    STAGING = 3
    DIMENSIONS = 4
    FACTS = 5
    CALCULATIONS = 6
    EXCEPTIONS = 7
    REPORTS = 8
    RECONCILIATION = 9
    EXPORT = 10


# Each layer's tables in sequential stages. Tables in a stage are independent and built concurrently.
LAYERS = {
    Phase.STAGING: [
        [
            "stg_sales_order_line",
            "stg_load_freight",
            "stg_contract_pricing",
            "stg_product_master",
            "stg_customer_reference",
        ]
    ],
    Phase.DIMENSIONS: [
        ["dim_customer", "dim_shipto", "dim_carrier", "dim_date", "dim_commodity"],
        ["dim_product", "dim_customer_status"],
    ],
    Phase.FACTS: [
        ["fact_sales_order_line", "fact_load_freight", "fact_contract_price"]
    ],
    Phase.CALCULATIONS: [
        [
            "calc_fob_variance_summary",
            "calc_customer_performance",
            "calc_freight_summary",
            "calc_load_utilization",
        ]
    ],
    Phase.EXCEPTIONS: [
        [
            "exc_missing_contract_pricing",
            "exc_negative_fob_variance",
            "exc_negative_freight_margin",
            "exc_missing_mappings",
            "exc_data_quality",
        ],
        ["exc_master"],
    ],
    Phase.REPORTS: [
        [
            "rpt_fob_variance_detail",
            "rpt_load_efficiency_by_shipto",
            "rpt_exception_open",
            "rpt_customer_scorecard",
            "rpt_executive_summary",
            "rpt_freight_performance",
            "rpt_exception_summary",
        ]
    ],
}


def get_layer_tables(phase: Phase) -> list[str]:
    """Return the names of all tables in a layer."""
    return [table for stage in LAYERS[phase] for table in stage]
