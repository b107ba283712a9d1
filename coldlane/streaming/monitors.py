"""Streaming monitors for incoming sales lines and loads.

Rows can arrive weeks or months late and some have mistyped years, so no monitor sets a watermark:
late rows still update their key, and far-future dates cannot cause other rows to be dropped. Each
monitor is a single aggregation with small, fixed-size state per key. Partial aggregation before the
shuffle keeps hot keys from causing skew.
"""

from pyspark.sql import DataFrame

from coldlane.functions import freight
from coldlane.functions.columns import named_columns, sum_columns
from coldlane.functions.sales import LINE_KEY, pricing_loss_band
from coldlane.operators.joins import union_all
from coldlane.streaming.jobs import Feed, LiveTable
from coldlane.warehouse import staging
from coldlane.warehouse.model import Warehouse


def daily_sales(order_lines: DataFrame, root: str) -> LiveTable:
    """Aggregate provisional cases and revenue by ship date and HQ, before deduplication."""
    key_columns = ["ship_date", "hq_name"]
    daily_totals = (
        staging.parse_sales_lines_with_revenue(order_lines)
        .filter("ship_date IS NOT NULL AND revenue IS NOT NULL")
        .groupBy(*key_columns)
        .agg(
            *named_columns(line_count="count(*)", cases="sum(qty)"),
            *sum_columns("revenue"),
        )
    )
    return LiveTable(daily_totals, key_columns, root)


def duplicate_lines(order_lines: DataFrame, root: str) -> LiveTable:
    """Track duplicate (order, load, item) keys, regardless of the time between arrivals."""
    key_stats = order_lines.groupBy(*LINE_KEY).agg(
        *named_columns(
            duplicate_count="count(*)",
            first_batch="min(batch_id)",
            last_batch="max(batch_id)",
            min_qty="min(qty)",
            max_qty="max(qty)",
        )
    )
    return LiveTable(key_stats.filter("duplicate_count > 1"), LINE_KEY, root)


def variance_alerts(
    order_lines: DataFrame, master_data: Warehouse, root: str
) -> LiveTable:
    """Maintain one alert per line key sold below contract price.

    Rows are evaluated independently so that alerts do not wait for possible duplicates. Pricing
    runs as a separate query because Spark only splits a join skewed by a hot customer key when
    the query is stateless.
    """
    priced_lines = master_data.priced_lines_of(staging.usable_sales_lines(order_lines))
    loss_feed = Feed(
        priced_lines.filter("negative_variance = 1").select(
            *LINE_KEY, "total_variance"
        ),
        f"{root}/losses",
    )
    alerts = (
        loss_feed.follow()
        .groupBy(*LINE_KEY)
        .agg(
            *named_columns(
                alerting_rows="count(*)", worst_variance="min(total_variance)"
            )
        )
        .withColumn("impact_band", pricing_loss_band("worst_variance"))
    )
    return LiveTable(alerts, LINE_KEY, root, upstream=loss_feed)


def freight_status(
    freight_loads: DataFrame, order_lines: DataFrame, root: str
) -> LiveTable:
    """Track each billed load's delivery mode and billing status, regardless of arrival order.

    The two streams are unioned and aggregated rather than joined, so the state holds one row per
    load instead of every line received.
    """
    bills = staging.parse_loads(freight_loads).select(
        "load_id", "charged", *named_columns(is_bill="true")
    )
    lines = order_lines.select(
        "load_id",
        *named_columns(
            is_bill="false",
            mode_strength=freight.delivery_mode_priority("mode_of_delivery"),
        ),
    )
    loads = (
        union_all([bills, lines])
        .filter("load_id IS NOT NULL")
        .groupBy("load_id")
        .agg(
            *named_columns(
                load_rows="count_if(is_bill)",
                line_rows="count_if(NOT is_bill)",
                charged="max(charged)",
                delivery_mode=freight.delivery_mode("max(mode_strength)"),
            )
        )
        .filter("load_rows > 0")
        .withColumn(
            "freight_status", freight.freight_status("delivery_mode", "charged")
        )
    )
    return LiveTable(loads, ["load_id"], root)
