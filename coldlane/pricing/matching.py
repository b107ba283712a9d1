"""Match sales lines to prices using the contract hierarchy.

Each line is priced from the most specific tier with a matching rule. Within a tier, the lowest
price is selected, with ties broken by the lowest key. The best offer per tier is computed before
joining to the lines, so each line matches at most one offer per tier.

Offers small enough to broadcast are joined to the lines one tier at a time. Otherwise, a bitmap of
offer scopes identifies the tiers each line may match. Those tiers are resolved once per distinct
combination of IDs, and only lines with a possible match go through a single shuffle.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from coldlane.functions.columns import (
    all_not_null,
    columns_except,
    named_columns,
    quoted,
)
from coldlane.functions.sales import LINE_KEY, NO_MATCH, TIERS, Tier, total_variance
from coldlane.operators.intervals import (
    index_timeline,
    lookup_in_force,
    build_min_value_timeline,
    with_date_bin,
)
from coldlane.operators.joins import (
    build_key_bitmap,
    lookup,
    union_all,
    with_bitmap_hit,
)
from coldlane.operators.lineage import materialize, materialize_if_large
from coldlane.operators.sizing import is_small

OFFER_SCOPE_COLUMNS = ("match_tier", "party_id", "product_id")

_TIER_ID_COLUMNS = tuple(
    dict.fromkeys(name for tier in TIERS for name in (tier.party, tier.product))
)
_MATCH_INPUT_COLUMNS = tuple(
    dict.fromkeys((*LINE_KEY, *_TIER_ID_COLUMNS, "ship_date", "qty", "actual_fob"))
)


def match_ignoring_dates(lines: DataFrame, staged_rules: DataFrame) -> DataFrame:
    """Price each line with its best matching clean rule, ignoring effective dates."""
    lines = lines.select(*_MATCH_INPUT_COLUMNS)
    best_offers = materialize_if_large(
        _expand_rules_to_offers(staged_rules)
        .groupBy(*OFFER_SCOPE_COLUMNS)
        .agg(*named_columns(offer="min(offer)"))
    )
    if is_small(best_offers):
        return _select_match_columns(_join_offers_by_tier(lines, best_offers, lookup))
    return _select_match_columns(
        _with_best_offer(_with_candidates(lines, best_offers), "candidates[0]")
    )


def match_as_of_ship_date(lines: DataFrame, staged_rules: DataFrame) -> DataFrame:
    """Price each line with the best clean rule effective on its ship date."""
    return _select_match_columns(
        with_effective_offer(
            lines.select(*_MATCH_INPUT_COLUMNS), index_offers(staged_rules)
        )
    )


def index_offers(staged_rules: DataFrame) -> DataFrame:
    """Build a date index of the best offer per tier and scope for :func:`with_effective_offer`."""
    return index_timeline(_build_offer_timeline(staged_rules))


def with_effective_offer(lines: DataFrame, offer_index: DataFrame) -> DataFrame:
    """Add the tier, key and price of the best rule effective on each line's ship date."""
    if is_small(offer_index) or lines.isStreaming:
        return _join_offers_by_tier(
            lines, offer_index, partial(lookup_in_force, day="ship_date")
        )
    lines_with_candidates = _with_candidates(
        with_date_bin(lines, "ship_date"), offer_index, "_stretch"
    ).drop("_stretch")
    is_effective = "ship_date >= each.valid_from AND ship_date <= each.valid_to"
    return _with_best_offer(
        lines_with_candidates, f"get(filter(candidates, each -> {is_effective}), 0)"
    )


def build_price_timeline(staged_rules: DataFrame) -> DataFrame:
    """Return the applicable rule and price for each tier, scope and validity interval."""
    return _build_offer_timeline(staged_rules).select(
        *OFFER_SCOPE_COLUMNS,
        "valid_from",
        "valid_to",
        "offer.contract_price_key",
        "offer.contract_fob",
    )


def _expand_rules_to_offers(staged_rules: DataFrame) -> DataFrame:
    """Emit one offer per clean rule and tier with both IDs set. The best offer sorts first."""
    stack_args = ", ".join(
        f"'{tier.label}', {tier.party}, {tier.product}" for tier in TIERS
    )
    return (
        staged_rules.filter("is_clean = 1")
        .selectExpr(
            f"stack({len(TIERS)}, {stack_args}) AS ({', '.join(OFFER_SCOPE_COLUMNS)})",
            "struct(contract_fob, contract_price_key) AS offer",
            "effective_date",
            "expiration_date",
        )
        .filter("party_id IS NOT NULL AND product_id IS NOT NULL")
    )


def _build_offer_timeline(staged_rules: DataFrame) -> DataFrame:
    offers = materialize_if_large(_expand_rules_to_offers(staged_rules))
    return build_min_value_timeline(
        offers, OFFER_SCOPE_COLUMNS, "offer", "effective_date", "expiration_date"
    )


def _select_tier_offers(offers: DataFrame, tier: Tier) -> DataFrame:
    """Return one tier's offers, with the ID columns renamed to match the sales line join keys."""
    tier_offers = offers.filter(f"match_tier = '{tier.label}'").drop("match_tier")
    return tier_offers.withColumnsRenamed(
        {"party_id": tier.party, "product_id": tier.product}
    )


def _join_offers_by_tier(
    lines: DataFrame,
    offers: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Join each tier's offers and keep the first match in tier order."""
    offer_columns = {tier: f"offer_{tier.number}" for tier in TIERS}
    for tier, offer_column in offer_columns.items():
        tier_offers = _select_tier_offers(offers, tier).withColumnRenamed(
            "offer", offer_column
        )
        lines = join_fn(lines, tier_offers, [tier.party, tier.product])
    when_clauses = " ".join(
        f"WHEN {offer_column} IS NOT NULL THEN struct({tier.number} AS tier_number, {offer_column} AS offer)"
        for tier, offer_column in offer_columns.items()
    )
    return _with_best_offer(lines, f"CASE {when_clauses} END").drop(
        *offer_columns.values()
    )


def _with_candidates(
    lines: DataFrame, offers: DataFrame, *period_columns: str
) -> DataFrame:
    """Add ``candidates``: the offers matching a line's IDs and ``period_columns``, in tier order."""
    scope_bitmap = materialize(build_key_bitmap(offers, OFFER_SCOPE_COLUMNS))
    hit_columns = {tier: f"_in_tier_{tier.number}" for tier in TIERS}
    flagged_lines = lines
    for tier, hit_column in hit_columns.items():
        scope_exprs = [quoted(tier.label), tier.party, tier.product]
        flagged_lines = with_bitmap_hit(
            flagged_lines, hit_column, scope_bitmap, scope_exprs
        )
    flagged_lines = materialize_if_large(flagged_lines)
    has_any_hit = expr(" OR ".join(hit_columns.values()))

    # Null out IDs that cannot affect the match, so lines differing only in those IDs share a join key.
    def nullify_unused_id(name: str) -> str:
        hits = (
            hit_column
            for tier, hit_column in hit_columns.items()
            if name in (tier.party, tier.product)
        )
        return f"IF({' OR '.join(hits)}, {name}, NULL)"

    key_exprs = {f"_{name}": nullify_unused_id(name) for name in _TIER_ID_COLUMNS}
    join_keys = [*key_exprs, *period_columns]
    lines_with_hits = flagged_lines.filter(has_any_hit).select(
        *lines.columns, *named_columns(**key_exprs)
    )
    distinct_keys = materialize_if_large(
        lines_with_hits.select(*join_keys)
        .distinct()
        .toDF(*_TIER_ID_COLUMNS, *period_columns)
    )
    candidates = materialize_if_large(
        _collect_candidates(distinct_keys, offers, *period_columns).toDF(
            *join_keys, "candidates"
        )
    )
    joined_lines = lookup(
        lines_with_hits, candidates, join_keys, match_nulls=True
    ).drop(*key_exprs)
    return union_all(
        [joined_lines, flagged_lines.filter(~has_any_hit).select(*lines.columns)]
    )


def _collect_candidates(
    distinct_keys: DataFrame, offers: DataFrame, *period_columns: str
) -> DataFrame:
    """Collect all offers per combination of IDs and ``period_columns``, omitting unmatched keys."""

    def join_tier_offers(tier: Tier) -> DataFrame:
        join_keys = [tier.party, tier.product, *period_columns]
        matches = lookup(
            distinct_keys.filter(all_not_null(*join_keys)),
            _select_tier_offers(offers, tier),
            join_keys,
            "inner",
        )
        return matches.select("*", lit(tier.number).alias("tier_number"))

    candidate = struct(
        "tier_number", *columns_except(offers, *OFFER_SCOPE_COLUMNS, *period_columns)
    )
    sorted_candidates = sort_array(collect_list(candidate)).alias("candidates")
    return (
        union_all(map(join_tier_offers, TIERS))
        .groupBy(*distinct_keys.columns)
        .agg(sorted_candidates)
    )


def _with_best_offer(lines: DataFrame, best_offer_expr: str) -> DataFrame:
    """Add the tier, key and price of the best offer, overwriting any existing values."""
    when_clauses = " ".join(f"WHEN {tier.number} THEN '{tier.label}'" for tier in TIERS)
    match_columns = {
        "match_tier": expr(
            f"CASE winner.tier_number {when_clauses} ELSE '{NO_MATCH}' END"
        ),
        "tier_number": expr(f"coalesce(winner.tier_number, {len(TIERS) + 1})"),
        "contract_price_key": col("winner.offer.contract_price_key"),
        "contract_fob": col("winner.offer.contract_fob"),
    }
    priced_lines = lines.withColumn("winner", expr(best_offer_expr)).withColumns(
        match_columns
    )
    return priced_lines.drop("winner", "candidates")


def _select_match_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        *LINE_KEY,
        "ship_date",
        "match_tier",
        "tier_number",
        "contract_price_key",
        "contract_fob",
        *named_columns(
            total_variance=total_variance("actual_fob", "contract_fob", "qty")
        ),
    )
