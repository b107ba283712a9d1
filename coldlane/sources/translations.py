"""Default code translations for contract sheets that have no maintained lookup table."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.sources.inputs import create_literal_df
from coldlane.sources.schemas import INPUT_SCHEMAS

# Maps each HQ name used in orders to its code on the contract sheet.
HQ_CODES = {
    "Costco US": ["COSTCO"],
    "Kroger": ["KROGER"],
    "WMT": ["WALMART"],
}

# Maps each commodity ID to the uppercase spellings found on contract sheets, including typos.
COMMODITY_SPELLINGS = {
    "Cauliflower": ["CAULIFLOWER"],
    "Organic Cauliflower": ["ORGANIC CAULIFLOWER"],
    "Process Cauliflower": ["PROCESSED CAULIFLOWER", "PROCESS CAULIFLOWER"],
    "Process Organic Cauliflower": [
        "PROCESSED ORGANIC CAULIFLOWER",
        "PROCESS ORGANIC CAULIFLOWER",
    ],
    "Broccoli": ["BROCCOLI", "BROCCOLI CROWNS", "BROCCOLI CROWN"],
    "Broccoli Bunch": ["BROCCOLI BUNCH"],
    "Organic Broccoli": ["ORGANIC BROCCOLI"],
    "Process Broccoli": [
        "PROCESSED BROCCOIL",
        "PROCESSED BROCCOLI",
        "PROCESS BROCCOLI",
    ],
    "Process Organic Broccoli": [
        "PROCESSED ORGANIC BROCCOLI",
        "PROCESS ORGANIC BROCCOLI",
    ],
    "Celery": ["CELERY", "CELERY HEARTS", "CELERY STALK", "CELERY STICKS"],
    "Organic Celery": ["ORGANIC CELERY", "ORGANIC CELERY STICKS"],
    "Process Celery": ["PROCESSED CELERY", "PROCESS CELERY"],
    "Process Organic Celery": ["PROCESSED ORGANIC CELERY", "PROCESS ORGANIC CELERY"],
    "Romaine": ["ROMAINE"],
    "Romaine Hearts": ["ROMAINE HEARTS"],
    "Organic Romaine Hearts": ["ORGANIC ROMAINE", "ORGANIC ROMAINE HEARTS"],
    "Lettuce": ["LETTUCE"],
    "Green Leaf": ["GREEN LEAF"],
    "Red Leaf": ["RED LEAF"],
    "Green Cabbage": ["GREEN CABBAGE"],
    "Red Cabbage": ["RED CABBAGE"],
    "Napa": ["NAPA", "NAPA CABBAGE"],
    "Brussels Sprouts": ["BRUSSELS SPROUTS", "BRUSSEL SPROUTS"],
    "Process Brussels Sprouts": [
        "PROCESSED BRUSSELS SPROUTS",
        "PROCESS BRUSSELS SPROUTS",
    ],
    "Cilantro": ["CILANTRO"],
    "Parsley": ["PARSLEY", "PARSLEY, CURLEY", "PARSLEY, ITALIAN", "PARSLEY, CURLY"],
    "Spinach": ["SPINACH"],
    "Bok Choy": ["BOK CHOY"],
    "Process Medley": ["PROCESSED MEDLEY", "PROCESS MEDLEY"],
    "Process Organic Medley": ["PROCESSED ORGANIC MEDLEY", "PROCESS ORGANIC MEDLEY"],
}


def default_translations(spark: SparkSession) -> DataFrame:
    """Return the built-in codes and spellings with the ``code_translations`` input schema."""
    rows = [
        (spelling, code_kind, canonical_name)
        for code_kind, mapping in (("HQ", HQ_CODES), ("COMMODITY", COMMODITY_SPELLINGS))
        for canonical_name, spellings in mapping.items()
        for spelling in spellings
    ]
    return create_literal_df(spark, rows, INPUT_SCHEMAS["code_translations"])
