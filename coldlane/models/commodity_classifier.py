"""Text classifier that suggests a commodity for each item from its description."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_max, col, expr, lit, transform

from coldlane.functions.columns import flag_columns, named_columns
from coldlane.operators.ranking import with_sequence_number

HOLDOUT_INTERVAL = 5

_NUM_FEATURES = 2**15
_SMOOTHING = 0.02
# Descriptions abbreviate words by truncating them, so word prefixes are also used as features.
_STEM_LENGTHS = (3, 4)
_ATTRIBUTES = ("item_category", "organic_conventional_flag")


def suggest_commodities(staged_products: DataFrame) -> DataFrame:
    """Predict the most likely commodity, with a confidence score, for each described produce item.

    Trains a naive Bayes model on the mapped items. Every fifth mapped item is held out so that
    accuracy can be measured before the suggestions for unmapped items are relied on.
    """
    items = _with_holdout_flag(_select_described_produce_items(staged_products))
    output_columns = ["item_id", "known_commodity", "is_held_out"]
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    features_df = hashing_tf.transform(items)
    train_df = features_df.filter("known_commodity IS NOT NULL AND is_held_out = 0")
    if train_df.isEmpty():
        return items.select(
            *output_columns,
            *named_columns(
                suggested_commodity="string(NULL)", confidence="double(NULL)"
            ),
        )

    label_indexer = StringIndexer(
        inputCol="known_commodity", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    model = NaiveBayes(smoothing=_SMOOTHING).fit(label_indexer.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="suggested_commodity",
        labels=label_indexer.labelsArray[0],
    )
    return label_decoder.transform(model.transform(features_df)).select(
        *output_columns,
        "suggested_commodity",
        *named_columns(confidence=_confidence("probability")),
    )


def _confidence(probability_column: str) -> Column:
    """Return the top label's probability, corrected for each word being recounted per stem."""
    exponent = 1 / (1 + len(_STEM_LENGTHS))
    weights = transform(vector_to_array(col(probability_column)), lambda p: p**exponent)
    return array_max(weights) / aggregate(weights, lit(0.0), lambda acc, x: acc + x)


def _select_described_produce_items(staged_products: DataFrame) -> DataFrame:
    return staged_products.filter(
        "dedup_rank = 1 AND item_id IS NOT NULL AND missing_description = 0 AND non_produce = 0"
    ).select(
        "item_id",
        *named_columns(known_commodity="commodity_id", terms=_extract_terms()),
    )


def _extract_terms() -> Column:
    """Return the description's words, their stems and the item's attributes as feature terms."""
    words = r"regexp_extract_all(upper(item_description), r'[\p{L}\p{M}]+', 0)"
    stems = [
        f"transform({words}, word -> left(word, {length}) || '*')"
        for length in _STEM_LENGTHS
    ]
    attributes = ", ".join(f"'{name}=' || upper(trim({name}))" for name in _ATTRIBUTES)
    return expr(
        f"concat({words}, {', '.join(stems)}, array_compact(array({attributes})))"
    )


def _with_holdout_flag(items: DataFrame) -> DataFrame:
    """Flag every fifth mapped item, ordered by ID hash, to get an exact holdout fraction."""
    hashed_df = items.select(
        "*", *named_columns(unmapped="known_commodity IS NULL", lot="xxhash64(item_id)")
    )
    numbered_df = with_sequence_number(
        hashed_df, "place", ["unmapped", "lot", "item_id"]
    )
    is_held_out = (
        f"NOT unmapped AND place % {HOLDOUT_INTERVAL} = {HOLDOUT_INTERVAL // 2 + 1}"
    )
    return numbered_df.select(*items.columns, *flag_columns(is_held_out=is_held_out))
