"""Summarize exceptions by financial impact and by ingested batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.columns import named_columns
from coldlane.functions.decimals import AMOUNT, safe_divide
from coldlane.functions.sales import pricing_loss_band


def summarize_impact_bands(
    line_exceptions: DataFrame, freight_losses: DataFrame
) -> DataFrame:
    """Summarize pricing and freight losses by exception type and impact band."""
    pricing_impacts = line_exceptions.filter("negative_variance = 1").select(
        "exception_type",
        *named_columns(
            impact_band=pricing_loss_band("total_variance"),
            party="customer_id",
            impact="total_variance",
        ),
    )
    freight_impacts = freight_losses.select(
        "exception_type",
        "impact_band",
        *named_columns(party="carrier_id", impact=f"CAST(margin AS {AMOUNT})"),
    )
    band_totals = (
        pricing_impacts.unionByName(freight_impacts)
        .groupBy("exception_type", "impact_band")
        .agg(
            *named_columns(
                exception_count="count(*)",
                party_count="count(DISTINCT party)",
                total_impact="sum(impact)",
                worst_impact="min(impact)",
            )
        )
    )
    type_total = F.sum("total_impact").over(Window.partitionBy("exception_type"))
    return band_totals.withColumn("type_total", type_total).select(
        *band_totals.columns,
        *named_columns(impact_share=safe_divide("total_impact", "type_total")),
    )


def score_batches(exception_log: DataFrame) -> DataFrame:
    """Aggregate exception counts and impact per batch. Exceptions are detected across all batches."""
    return exception_log.groupBy("batch_id").agg(
        *named_columns(
            total_exceptions="count(*)",
            high_count="count_if(severity = 'HIGH')",
            medium_count="count_if(severity = 'MEDIUM')",
            total_impact="sum(coalesce(financial_impact, 0))",
        )
    )


def find_contract_gaps(line_exceptions: DataFrame) -> DataFrame:
    """Summarize unpriced sales for each HQ and commodity pair with no contract sheet price.

    A null HQ or commodity means the master data must be completed before any price can apply.
    """
    return (
        line_exceptions.filter("no_match = 1")
        .groupBy("customer_hq_id", "commodity_id")
        .agg(
            *named_columns(
                exception_count="count(*)",
                customer_count="count(DISTINCT customer_id)",
                unpriced_revenue="sum(revenue)",
                avg_actual_fob=safe_divide("sum(revenue)", "sum(qty)"),
                last_ship_date="max(ship_date)",
            )
        )
    )
