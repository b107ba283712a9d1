"""Load-level analytics combining freight and sales data."""

from pyspark.sql import DataFrame

from coldlane.functions.columns import flag_columns, named_columns, sum_columns
from coldlane.functions.dates import in_calendar, calendar_month_columns
from coldlane.functions.decimals import PALLETS_TOTAL, add_amounts, safe_divide
from coldlane.functions.freight import TRUCK_PALLET_CAPACITY, pallet_shortfall
from coldlane.functions.parsing import normalize_code
from coldlane.operators.components import connected_components
from coldlane.operators.groups import with_group_totals
from coldlane.operators.lineage import materialize, materialize_if_large
from coldlane.warehouse.calculations import sales_measures


def build_load_watch_list(
    loads: DataFrame, target_pallets: int = TRUCK_PALLET_CAPACITY
) -> DataFrame:
    """Return loads with a negative freight margin or fewer pallets than the target."""
    return loads.filter(f"margin < 0 OR pallets < {target_pallets}").select(
        "load_id",
        "carrier_id",
        "warehouse",
        "load_date",
        "mode_clean",
        "margin",
        "pallets",
        "band",
        *named_columns(freight_exception="IF(margin < 0, 'Freight Loss', NULL)"),
        *flag_columns(below_target=f"pallets < {target_pallets}"),
        *named_columns(
            pallet_shortfall=pallet_shortfall("pallets", target_pallets).cast(
                PALLETS_TOTAL
            )
        ),
    )


def compute_load_profitability(sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute price variance, freight margin and cost per case for loads in either fact table."""
    sales_by_load = sales.groupBy("load_id").agg(
        *sales_measures(), *named_columns(customer_count="count(DISTINCT customer_id)")
    )
    freight_columns = ["carrier_id", "mode_clean", "pallets", "cost", "margin"]
    return sales_by_load.join(
        loads.select("load_id", *freight_columns), "load_id", "full"
    ).select(
        "load_id",
        *named_columns(
            coverage="CASE WHEN line_count IS NULL THEN 'FreightOnly'"
            " WHEN carrier_id IS NULL THEN 'SalesOnly' ELSE 'Both' END"
        ),
        *freight_columns,
        *named_columns(
            line_count="coalesce(line_count, 0)",
            customer_count="coalesce(customer_count, 0)",
        ),
        "cases",
        "revenue",
        "total_variance",
        *named_columns(
            cost_per_case=safe_divide("cost", "cases"),
            combined_margin=add_amounts("total_variance", "margin"),
        ),
    )


def compute_avg_pallets_by_hq(sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute average pallets per load by HQ and month, counting a shared load once per HQ."""
    load_hqs = sales.filter("customer_hq_id IS NOT NULL").select(
        "load_id", "customer_hq_id"
    )
    load_details = loads.select("load_id", "load_date", "pallets")
    return (
        with_group_totals(
            materialize_if_large(load_hqs.distinct()),
            ["load_id"],
            load_details,
            hq_count="count(*)",
        )
        .filter(in_calendar("load_date"))
        .groupBy("customer_hq_id", *calendar_month_columns("load_date"))
        .agg(
            *named_columns(
                load_count="count(*)", shared_loads="count_if(hq_count > 1)"
            ),
            *sum_columns("pallets"),
        )
        .withColumn("avg_pallets", safe_divide("pallets", "load_count"))
    )


def find_truck_sharing_groups(order_lines: DataFrame) -> DataFrame:
    """Group ship-tos that share loads, directly or transitively, using connected components.

    Freight is allocated by cases, so a change at one ship-to can affect the allocation of any
    other in its group. Each ship-to has an edge only to the minimum ship-to ID on each of its
    loads, which yields the same components as connecting every pair on a load.
    """
    stops = materialize_if_large(
        order_lines.filter("ship_to IS NOT NULL AND load_id IS NOT NULL")
        .select("load_id", *named_columns(ship_to=normalize_code("ship_to")))
        .distinct()
    )
    edges = materialize(
        with_group_totals(stops, ["load_id"], first_stop="min(ship_to)")
        .groupBy("ship_to", "first_stop")
        .agg(*named_columns(loads="count(*)"))
    )
    components = connected_components(
        edges.select(*named_columns(a="ship_to", b="first_stop"))
    )

    # Each load has exactly one first_stop, so counting it there avoids double counting in a group.
    members = materialize_if_large(
        edges.groupBy("ship_to")
        .agg(
            *named_columns(
                own_loads="sum(loads)",
                led_loads="sum(IF(ship_to = first_stop, loads, 0))",
            )
        )
        .join(components.toDF("ship_to", "label"), "ship_to", "left")
        .select("*", *named_columns(component="coalesce(label, ship_to)"))
    )
    return with_group_totals(
        members,
        ["component"],
        group_id="min(ship_to)",
        group_size="count(*)",
        group_loads="sum(led_loads)",
    ).select("ship_to", "group_id", "group_size", "group_loads", "own_loads")
