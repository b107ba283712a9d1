"""Reports: the seven tables that the dashboards read."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, lag, row_number

from coldlane.functions.columns import (
    columns_except,
    named_columns,
    true_first,
    sum_columns,
)
from coldlane.functions.dates import FISCAL_START_MONTH, MONTH_COLUMNS, fiscal_columns
from coldlane.functions.decimals import (
    CASES_TOTAL,
    FREIGHT_TOTAL,
    PALLETS_TOTAL,
    add_amounts,
    safe_divide,
    relative_change,
)
from coldlane.functions.freight import band_counts
from coldlane.functions.parsing import normalize_code
from coldlane.functions.sales import LINE_KEY
from coldlane.functions.statuses import (
    MASTER_STATUS_CODES,
    UNKNOWN_STATUS,
    status_label,
)
from coldlane.operators.groups import with_group_totals
from coldlane.operators.joins import lookup, union_all
from coldlane.operators.lineage import materialize, materialize_if_large
from coldlane.operators.ranking import RankSpec, with_global_rank, with_ranks
from coldlane.warehouse.calculations import CUSTOMER_COLUMNS, LOAD_COUNT_COLUMNS

# Minimum margin and minimum share of full or partial loads, in percent, for each carrier tier.
CARRIER_TIER_THRESHOLDS = {"Strong": (15, 80), "Adequate": (5, 65)}

RECENT_MONTHS = 3


def build_executive_summary(
    monthly_sales: DataFrame,
    monthly_freight: DataFrame,
    monthly_utilization: DataFrame,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Summarize each month that has sales and compare it with the previous month with sales."""
    sales = monthly_sales.groupBy(*MONTH_COLUMNS).agg(
        *named_columns(active_customers="count(*)"),
        *sum_columns("revenue"),
        *sum_columns("cases", cast=CASES_TOTAL),
        *sum_columns("total_variance", "negative_variance_lines", "no_match_lines"),
    )
    freight = monthly_freight.groupBy(*MONTH_COLUMNS).agg(
        *sum_columns("charged", "cost", "margin", cast=FREIGHT_TOTAL),
        *sum_columns("negative_margin_loads"),
    )
    utilization = monthly_utilization.groupBy(*MONTH_COLUMNS).agg(
        *sum_columns(*LOAD_COUNT_COLUMNS),
        *sum_columns("pallet_shortfall", cast=PALLETS_TOTAL),
        *named_columns(avg_fill_rate="avg(avg_fill_rate)"),
    )
    # An unpartitioned window is safe here: it sorts at most one row per calendar month.
    month_window = Window.orderBy(*MONTH_COLUMNS)
    summary = (
        sales.join(freight, list(MONTH_COLUMNS), "left")
        .join(utilization, list(MONTH_COLUMNS), "left")
        .withColumns(
            {
                "prior_revenue": lag("revenue").over(month_window),
                "prior_variance": lag("total_variance").over(month_window),
                "prior_margin": lag("margin").over(month_window),
            }
        )
    )
    return summary.select(
        *MONTH_COLUMNS,
        *fiscal_columns(fiscal_start_month),
        *columns_except(sales, *MONTH_COLUMNS),
        "charged",
        "cost",
        "margin",
        *named_columns(margin_pct=safe_divide("margin", "charged")),
        "negative_margin_loads",
        *LOAD_COUNT_COLUMNS,
        "pallet_shortfall",
        "avg_fill_rate",
        *named_columns(
            underutilization_rate=safe_divide("underutilized_loads", "load_count"),
            combined_margin=add_amounts("coalesce(total_variance, 0)", "margin"),
        ),
        "prior_revenue",
        "prior_variance",
        "prior_margin",
        *named_columns(
            revenue_change=relative_change("revenue", "prior_revenue"),
            variance_change=relative_change("total_variance", "prior_variance"),
        ),
    )


def product_hierarchy(dim_product: DataFrame, dim_commodity: DataFrame) -> DataFrame:
    """Return each product key with its commodity hierarchy, or ``UNKNOWN`` if unmapped."""
    products = dim_product.select(
        "product_key", "item_description", "pack_size", "commodity_key"
    )
    commodities = dim_commodity.select(
        "commodity_key", "commodity_id", "commodity_group", "commodity_category"
    )
    return lookup(products, commodities, "commodity_key")


def build_variance_detail(
    monthly_variance: DataFrame, dim_customer: DataFrame, products: DataFrame
) -> DataFrame:
    """Add dimension attributes and rank by ascending variance per month and per customer.

    ``products`` is the output of :func:`product_hierarchy`. Most rows have zero or null variance
    and skip the sort: they tie directly after their group's negative variances, and the ranks of
    positive variances are offset by their count. ``monthly_variance`` is read several times, so it
    should be stored or materialized.
    """
    # Drop customer attributes and derived ratios here and restore them after the shuffles.
    ratios = {
        "avg_actual_fob": safe_divide("revenue", "cases"),
        "variance_per_case": safe_divide("total_variance", "matched_cases"),
    }
    monthly_variance = monthly_variance.drop(
        "customer_id", "customer_hq_id", "status_code", *ratios
    )
    ranked = with_ranks(
        monthly_variance.filter("total_variance <> 0"),
        month_place=RankSpec(by=["total_variance"], within=MONTH_COLUMNS),
        customer_place=RankSpec(by=["total_variance"], within=["customer_key"]),
    )
    is_zero_variance = "coalesce(total_variance, 0) = 0"
    detail = union_all([ranked, monthly_variance.filter(is_zero_variance)])

    counts_expr = f"struct(count_if(total_variance < 0) AS losses, count_if({is_zero_variance}) AS even)"
    # Safe to broadcast: the date dimension covers only 132 months.
    month_counts = broadcast(
        monthly_variance.groupBy(*MONTH_COLUMNS).agg(*named_columns(month=counts_expr))
    )
    customer_attrs = dim_customer.select(
        *CUSTOMER_COLUMNS, "customer_name", "customer_region", "customer_segment"
    )
    customers = monthly_variance.groupBy("customer_key").agg(
        *named_columns(customer=counts_expr)
    )
    customers = lookup(customers, customer_attrs, "customer_key")
    detail = lookup(detail, customers, "customer_key").join(
        month_counts, list(MONTH_COLUMNS)
    )
    ranks = {
        f"rank_in_{group}": expr(
            f"coalesce({group}_place + IF(total_variance > 0, {group}.even, 0), {group}.losses + 1)"
        )
        for group in ("month", "customer")
    }
    return lookup(detail.withColumns(ranks | ratios), products, "product_key").select(
        *MONTH_COLUMNS,
        "customer_key",
        "customer_id",
        "customer_name",
        "customer_hq_id",
        *named_columns(status_label=status_label("status_code")),
        "customer_region",
        "customer_segment",
        "product_key",
        "item_id",
        "item_description",
        "pack_size",
        "commodity_id",
        "commodity_group",
        "commodity_category",
        "line_count",
        "no_match_lines",
        "negative_variance_lines",
        "cases",
        "matched_cases",
        "revenue",
        "avg_actual_fob",
        "avg_contract_fob",
        "variance_per_case",
        "total_variance",
        "rank_in_month",
        "rank_in_customer",
    )


def build_freight_performance(
    monthly_freight: DataFrame, monthly_utilization: DataFrame
) -> DataFrame:
    """Join margin and load utilization per carrier and month, and assign a performance tier."""
    grain = ["carrier_key", *MONTH_COLUMNS]
    utilization_columns = [
        "avg_fill_rate",
        "min_fill_rate",
        "max_fill_rate",
        "pallet_shortfall",
        "underutilization_rate",
    ]
    financial_columns = ["charged", "cost", "margin", "margin_pct"]
    return monthly_freight.join(
        monthly_utilization.select(*grain, *utilization_columns), grain, "left"
    ).select(
        *columns_except(monthly_freight, *financial_columns),
        *utilization_columns,
        *financial_columns,
        *named_columns(performance_tier=_performance_tier()),
    )


def _performance_tier() -> Column:
    """Derive the tier from exact totals, since a rounded ratio could narrowly miss a threshold."""
    when_clauses = " ".join(
        f"WHEN 100 * margin >= {min_margin_pct} * charged"
        f" AND 100 * (full_loads + partial_loads) >= {min_utilized_pct} * load_count THEN '{tier}'"
        for tier, (min_margin_pct, min_utilized_pct) in CARRIER_TIER_THRESHOLDS.items()
    )
    return expr(
        f"CASE WHEN margin_pct < 0 THEN 'Negative' {when_clauses} ELSE 'At_Risk' END"
    )


def build_customer_scorecard(
    monthly_metrics: DataFrame,
    exception_log: DataFrame,
    recent_months_cross_year: bool = False,
) -> DataFrame:
    """Return all-time and trailing three-month metrics, health tier and ranks per customer.

    Customers whose status is not a member of the status dimension are excluded.
    """
    open_exceptions = (
        exception_log.filter(
            "secondary_type = 'Customer' AND resolution_status = 'OPEN'"
        )
        .groupBy(*named_columns(customer_id="secondary_id"))
        .agg(
            *named_columns(
                open_exceptions="count(*)", open_impact="sum(financial_impact)"
            )
        )
    )
    customer_metrics = _aggregate_customer_metrics(
        monthly_metrics, recent_months_cross_year
    )
    scored = customer_metrics.join(open_exceptions, "customer_id", "left").select(
        *customer_metrics.columns,
        *named_columns(
            open_exceptions="coalesce(open_exceptions, 0)",
            open_impact="coalesce(open_impact, 0)",
            health_tier="CASE WHEN total_variance < 0 AND no_match_lines > 0 THEN 'Critical'"
            " WHEN total_variance < 0 OR no_match_lines > 0 THEN 'At_Risk' ELSE 'Healthy' END",
            variance_or_zero="coalesce(total_variance, 0)",
        ),
    )
    return with_ranks(
        materialize(scored),
        revenue_rank=RankSpec(by=["revenue"], descending=True),
        variance_rank=RankSpec(by=["variance_or_zero"]),
    ).drop("variance_or_zero")


def _aggregate_customer_metrics(
    monthly_metrics: DataFrame, recent_months_cross_year: bool
) -> DataFrame:
    month_index = "calendar_year * 12 + calendar_month - 1"
    is_recent = f"{month_index} > latest_month - {RECENT_MONTHS}"
    if not recent_months_cross_year:
        is_recent += " AND calendar_year = latest_month DIV 12"
    return (
        with_group_totals(monthly_metrics, [], latest_month=f"max({month_index})")
        .filter(
            col("status_code").isin(*MASTER_STATUS_CODES, UNKNOWN_STATUS.status_code)
        )
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(
            *sum_columns("revenue"),
            *sum_columns("cases", cast=CASES_TOTAL),
            *sum_columns("total_variance", "allocated_margin", "combined_margin"),
            *sum_columns(
                "load_count", "line_count", "negative_variance_lines", "no_match_lines"
            ),
            *named_columns(
                active_months="count(*)",
                avg_monthly_revenue=safe_divide("sum(revenue)", "count(*)"),
                avg_monthly_variance=safe_divide("sum(total_variance)", "count(*)"),
                recent_revenue=f"sum(IF({is_recent}, revenue, NULL))",
                recent_variance=f"sum(IF({is_recent}, total_variance, NULL))",
                recent_combined_margin=f"sum(IF({is_recent}, combined_margin, NULL))",
            ),
        )
    )


def build_load_efficiency_by_shipto(sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Return contract-priced lines with allocated freight cost and ship-to utilization metrics.

    A multi-stop load is counted once, in full, for each ship-to it serves.
    """
    lines = sales.withColumn("ship_to", normalize_code("customer_id"))
    stops = materialize_if_large(
        lines.groupBy("load_id", "ship_to").agg(*sum_columns("qty"))
    )
    load_attrs = loads.select(
        "load_id", "pallets", "cost", "charged", "band", "mode_clean"
    )
    load_costs = (
        stops.groupBy("load_id")
        .agg(*named_columns(load_cases="sum(qty)"))
        .join(load_attrs, "load_id")
        .select(
            *load_attrs.columns,
            *named_columns(cost_per_case=safe_divide("cost", "load_cases")),
        )
    )
    shipto_metrics = (
        lookup(stops, load_attrs, "load_id", "inner")
        .groupBy("ship_to")
        .agg(
            *named_columns(total_loads="count(*)"),
            *band_counts(),
            *named_columns(
                avg_pallets=safe_divide("sum(pallets)", "count(*)"),
                min_pallets="min(pallets)",
                max_pallets="max(pallets)",
                pct_full_loads="CAST(100.0 * count_if(band = 'Full') / count(*) AS decimal(4,1))",
            ),
        )
    )
    priced_lines = lines.filter("no_match = 0").select(
        *LINE_KEY,
        "ship_to",
        "customer_hq_id",
        "ship_date_key",
        "qty",
        "revenue",
        "actual_fob",
        "contract_fob",
        "total_variance",
    )
    costed_lines = lookup(priced_lines, load_costs, "load_id")
    costed_lines = costed_lines.select(
        "*", *named_columns(allocated_cost="cost_per_case * qty")
    )
    return lookup(costed_lines, shipto_metrics, "ship_to")


def build_exception_summary(exception_log: DataFrame) -> DataFrame:
    """Aggregate exceptions by type, ranking high severity first and then by descending count."""
    impact = "coalesce(financial_impact, 0)"
    summary = exception_log.groupBy(
        "exception_type", "severity", "owner_domain", "resolution_status"
    ).agg(
        *named_columns(
            exception_count="count(*)",
            with_impact="count(financial_impact)",
            without_impact="count_if(financial_impact IS NULL)",
            total_impact=f"sum({impact})",
            min_impact=f"min({impact})",
            max_impact=f"max({impact})",
        )
    )
    # An unpartitioned window is safe here: there are only a dozen exception types.
    display_window = Window.orderBy(
        true_first("severity = 'HIGH'"), desc("exception_count"), "exception_type"
    )
    return summary.withColumn("display_order", row_number().over(display_window))


def build_open_exception_queue(exception_log: DataFrame) -> DataFrame:
    """Return all open, high-severity exceptions, ranked by largest loss."""
    open_exceptions = exception_log.filter(
        "severity = 'HIGH' AND resolution_status = 'OPEN'"
    ).select(
        "exception_id",
        "exception_type",
        "owner_domain",
        "primary_id",
        "primary_type",
        "secondary_id",
        "secondary_type",
        "financial_impact",
        "resolution_guidance",
        "batch_id",
    )
    return with_global_rank(
        open_exceptions.select(
            "*", *named_columns(impact_or_zero="coalesce(financial_impact, 0)")
        ),
        "queue_rank",
        by=["impact_or_zero", "exception_type", "primary_id"],
    ).select("queue_rank", *open_exceptions.columns)
