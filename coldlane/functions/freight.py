"""Business rules for truck loads: delivery mode, billing status and truck utilization."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from coldlane.functions.columns import label_by_threshold, named_columns

TRUCK_PALLET_CAPACITY = 24

# Minimum pallet count for each utilization band, and minimum margin for each loss band.
UTILIZATION_THRESHOLDS = {"Full": 22, "Partial": 18}
FREIGHT_LOSS_THRESHOLDS = {"Low": -100, "Medium": -500, "High": -2000}


def delivery_mode_priority(mode_of_delivery: str) -> Column:
    """Map a line's delivery mode to a priority: 2 for delivery, 1 for pickup, otherwise 0.

    A load is delivered if any of its lines is, so the maximum priority determines its mode.
    """
    return expr(
        f"CASE upper(trim({mode_of_delivery})) WHEN 'DLV' THEN 2 WHEN 'PUP' THEN 1 ELSE 0 END"
    )


def delivery_mode(priority: str) -> Column:
    """Map a load's maximum :func:`delivery_mode_priority` to ``DLV``, ``PUP`` or null."""
    return expr(f"CASE {priority} WHEN 2 THEN 'DLV' WHEN 1 THEN 'PUP' END")


def freight_status(mode: str, charge: str) -> Column:
    """Classify the freight charge by mode: pickups should be free and deliveries charged."""
    return expr(f"""CASE
            WHEN {charge} IS NULL THEN 'Missing (Null)'
            WHEN {mode} = 'PUP'
                THEN IF({charge} = 0, 'Valid Zero (FOB)', 'FOB with Freight (Review)')
            WHEN {mode} = 'DLV'
                THEN IF({charge} = 0, 'Missing Freight (DLV)', 'Freight Charged (DLV)')
            ELSE 'Review'
        END""")


def utilization_band(pallets: str) -> Column:
    """Classify a pallet count as ``Full``, ``Partial``, ``Underutilized`` or ``UNKNOWN`` (null)."""
    band = label_by_threshold(pallets, UTILIZATION_THRESHOLDS, "Underutilized")
    return when(expr(f"{pallets} IS NULL"), "UNKNOWN").otherwise(band)


def band_counts() -> list[Column]:
    """Return aggregate expressions that count loads by utilization ``band``."""
    return named_columns(
        full_loads="count_if(band = 'Full')",
        partial_loads="count_if(band = 'Partial')",
        underutilized_loads="count_if(band = 'Underutilized')",
    )


def pallet_shortfall(pallets: str, target: int = TRUCK_PALLET_CAPACITY) -> Column:
    """Return the number of pallets short of ``target``, or zero if the load exceeds it."""
    return expr(f"IF({pallets} > {target}, 0, {target} - {pallets})")


def freight_loss_band(margin: str) -> Column:
    """Classify a negative freight margin by severity, from ``Low`` to ``Critical``."""
    return label_by_threshold(margin, FREIGHT_LOSS_THRESHOLDS, "Critical")
