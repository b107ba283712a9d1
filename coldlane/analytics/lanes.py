"""Delivery costs by lane (warehouse and ship-to pair)."""

from pyspark.sql import DataFrame

from coldlane.functions.columns import named_columns, sum_columns
from coldlane.functions.decimals import CASES_TOTAL, safe_divide
from coldlane.operators.groups import with_group_totals
from coldlane.operators.joins import lookup
from coldlane.operators.lineage import materialize_if_large
from coldlane.warehouse.dimensions import DEFAULT_NAME, join_dimension

_LOAD_COLUMNS = ("delivery_mode", "warehouse", "band", "pallets", "cost", "margin")
_LOCATION_COLUMNS = ("ship_to_name", "city", "state_province")


def compute_lane_costs(
    sales: DataFrame,
    loads: DataFrame,
    staged_customers: DataFrame,
    dim_shipto: DataFrame,
) -> DataFrame:
    """Compute truck utilization, freight cost and freight margin per lane for delivered loads.

    A load's pallets count in full for each of its ship-tos. Its cost and margin are allocated pro
    rata by cases, so their totals across all lanes reconcile with the load totals.
    """
    stops = materialize_if_large(
        sales.groupBy("load_id", "customer_id").agg(*sum_columns("qty", "revenue"))
    )
    load_details = loads.select("load_id", *_LOAD_COLUMNS)
    lanes = (
        with_group_totals(
            stops, ["load_id"], load_details, load_cases="sum(qty)", stops="count(*)"
        )
        .filter("delivery_mode = 'DLV'")
        .withColumn("share", safe_divide("qty", "load_cases"))
        .groupBy("warehouse", "customer_id")
        .agg(
            *named_columns(
                load_count="count(*)",
                full_loads="count_if(band = 'Full')",
                underutilized_loads="count_if(band = 'Underutilized')",
                shared_loads="count_if(stops > 1)",
                avg_pallets=safe_divide("sum(pallets)", "count(*)"),
                cases=f"CAST(sum(qty) AS {CASES_TOTAL})",
                revenue="sum(revenue)",
                allocated_cost="sum(share * cost)",
                allocated_margin="sum(share * margin)",
                cost_per_case=safe_divide("sum(share * cost)", "sum(qty)"),
            )
        )
    )
    customers = staged_customers.filter("dedup_rank = 1").select(
        "customer_id", *named_columns(hq_name="customer_hq_name", is_known="true")
    )
    locations = dim_shipto.drop("customer_id").withColumnRenamed(
        "ship_to_id", "customer_id"
    )
    lanes_with_location = join_dimension(
        lanes, locations, "customer_id", "ship_to_key", *_LOCATION_COLUMNS
    )
    return lookup(lanes_with_location, customers, "customer_id").select(
        *lanes.columns[:2],
        *named_columns(customer_hq_name=f"IF(is_known, hq_name, '{DEFAULT_NAME}')"),
        *_LOCATION_COLUMNS,
        *lanes.columns[2:],
    )
