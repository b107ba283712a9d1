"""Near-duplicate grouping with MinHash LSH, BayesLSH pruning and exact Jaccard verification.

Only connected components are needed, so a bucket is never expanded into all its pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket member is compared with the bucket's most central member, the pivot. This connects a
   group of near-duplicates in linear time and resolves buckets whose members now share a component.
3. In the remaining buckets, members outside the largest component are compared with the rest. If
   that requires too many pairs, e.g. when unrelated texts share a passage, the members are first
   re-bucketed by their rarest shingles, which loses no edges (prefix filtering; Xiao et al.,
   WWW 2008).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    explode,
    least,
    monotonically_increasing_id,
    size,
)

from coldlane.functions.columns import named_columns
from coldlane.llm.columns import (
    document_key,
    doc_id_from_key,
    unique_column_name,
    with_struct_fields,
    with_lookup_fields,
)
from coldlane.llm.minhash import SimilarityConfig
from coldlane.operators.components import connected_components
from coldlane.operators.joins import lookup
from coldlane.operators.lineage import materialize, materialized

# Members of a bucket with more remaining candidate pairs than this are re-bucketed by rare shingles.
_MAX_DIRECT_PAIRS = 32
# Salt large buckets so that a task compares a node with at most about this many bucket members.
_MEMBERS_PER_SLICE = 256


def group_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates into connected components, each labelled with its lowest ``doc_id``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Text shorter than one shingle
    is treated as a single shingle, and long text is not truncated.

    Adds ``n_shingles``, ``component_id`` and ``kept``, which flags the first document in each
    group. Text that is null or has no words matches nothing. A pair exactly at the threshold is a
    match. Duplicate rows count as one document and get the same result. A null ``doc_id`` sorts
    last, and different texts with the same id are ordered by hash. Empty input returns an empty
    DataFrame.
    """
    return with_lookup_fields(
        docs,
        document_key(),
        _assign_duplicate_groups(docs, similarity),
        lambda assignment: assignment,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``group_near_copies`` group, keeping its first document."""
    join_key = unique_column_name(docs, "_doc")
    canonical_keys = (
        _assign_duplicate_groups(docs, similarity)
        .filter("kept")
        .select(col("doc").alias(join_key))
    )
    unique_docs = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return unique_docs.join(canonical_keys, join_key, "left_semi").drop(join_key)


@materialized
def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = docs.select(document_key().alias("doc"), "text")
    sketches = materialize(with_struct_fields(texts, similarity.sketch()).drop("text"))
    # Node ids are non-deterministic, so materialize them to keep them stable.
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            *named_columns(
                doc="min(doc)", size="first(n_shingles)", buckets="first(buckets)"
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )
    assignments = nodes.select("fingerprint", "doc", *named_columns(component="node"))
    for components in _find_components(nodes, texts, similarity):
        assignments = _map_to_components(assignments, "component", components)
    canonical_docs = lookup(
        assignments,
        assignments.groupBy("component").agg(*named_columns(first="min(doc)")),
        "component",
    )
    canonical_key = coalesce("first", "doc")
    result_cols = named_columns(
        component_id=doc_id_from_key(canonical_key), kept=canonical_key == col("doc")
    )
    unique_docs = sketches.select("doc", "n_shingles", "fingerprint").distinct()
    assigned_docs = lookup(
        unique_docs, canonical_docs.select("fingerprint", "first"), "fingerprint"
    )
    return assigned_docs.select("doc", "n_shingles", *result_cols)


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return two mappings: components from the pivot edges, then their merges via all other edges."""
    members = materialize(_find_shared_bucket_members(nodes))
    candidates = nodes.select("doc", "node").join(
        members.select("node").distinct(), "node"
    )
    candidate_texts = texts.join(candidates, "doc").dropDuplicates(["doc"])
    profiles = materialize(
        with_struct_fields(candidate_texts, similarity.profile()).drop("doc", "text")
    )

    pivot_edges = _verify_candidate_pairs(
        _deduplicate_and_prune_pairs(members, similarity, "size"), profiles, similarity
    )
    components = connected_components(pivot_edges)

    remaining_pairs = _find_cross_component_pairs(
        members, components, profiles, similarity
    )
    cross_edges = _verify_candidate_pairs(remaining_pairs, profiles, similarity)
    cross_edges = _map_to_components(
        _map_to_components(cross_edges, "a", components), "b", components
    )
    return [components, connected_components(cross_edges)]


def _find_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's pivot as ``other``.

    The pivot is the member with the most collisions across all bands.
    """
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    collision_cols = named_columns(met="sum(count) OVER (PARTITION BY node)")
    members = materialize(
        lookup(node_buckets, shared_buckets, "bucket", "inner").select(
            *node_buckets.columns, *collision_cols
        )
    )
    pivots = members.groupBy("bucket").agg(
        *named_columns(pivot="max(struct(met, node, size))")
    )
    pivots = pivots.select(
        "bucket", *named_columns(other="pivot.node", other_size="pivot.size")
    )
    return lookup(members, pivots, "bucket", "inner")


def _verify_candidate_pairs(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold.

    Only pairs that pass signature pruning carry a shingle set into the final join.
    """
    profiles_a, profiles_b = (
        profiles.selectExpr(
            f"node AS {side}",
            f"signature AS {side}_signature",
            f"shingles AS {side}_set",
        )
        for side in "ab"
    )
    pair_signatures = lookup(
        lookup(pairs, profiles_a.drop("a_set"), "a", "inner"), profiles_b, "b", "inner"
    )
    candidates = pair_signatures.filter(
        similarity.is_plausible(col("a_signature"), col("b_signature"))
    )
    overlap = size(array_intersect("a_set", "b_set"))
    meets_threshold = similarity.is_reached(overlap, size("a_set"), size("b_set"))
    return (
        lookup(candidates, profiles_a.drop("a_signature"), "a", "inner")
        .filter(meets_threshold)
        .select("a", "b")
    )


def _find_cross_component_pairs(
    members: DataFrame,
    components: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the unverified candidate pairs that share a band but span two components."""
    non_pivots = members.filter("node <> other").select(
        "bucket", "node", "size", *named_columns(reach="size")
    )
    band_members = materialize(
        _find_unresolved_members(non_pivots, components, similarity)
    )
    nodes_to_rebucket = band_members.filter(f"pairs > {_MAX_DIRECT_PAIRS}").select(
        "node"
    )
    unresolved = band_members.filter(f"pairs <= {_MAX_DIRECT_PAIRS}")
    if not nodes_to_rebucket.isEmpty():
        rebucketed = _bucket_by_rare_shingles(
            profiles.join(nodes_to_rebucket.distinct(), "node"), similarity
        )
        unresolved = unresolved.unionByName(
            materialize(_find_unresolved_members(rebucketed, components, similarity))
        )

    probe_members = unresolved.filter("component <> largest").select(
        "bucket",
        *named_columns(
            other="node",
            other_size="size",
            other_reach="reach",
            other_component="component",
        ),
        *named_columns(slice="explode(sequence(0, slices - 1))"),
    )
    salted_members = unresolved.select(
        "*", *named_columns(slice="pmod(xxhash64(node), slices)")
    )
    unique_pair_condition = "component = largest OR component < other_component"
    pairs = lookup(
        salted_members,
        probe_members,
        ["bucket", "slice"],
        "inner",
        where=unique_pair_condition,
    )
    return _deduplicate_and_prune_pairs(pairs, similarity, "reach")


def _deduplicate_and_prune_pairs(
    pairs: DataFrame, similarity: SimilarityConfig, bound_col: str
) -> DataFrame:
    """Return distinct pairs whose overlap upper bound (``bound_col``) can meet the threshold."""
    max_overlap = least(bound_col, f"other_{bound_col}")
    can_meet_threshold = similarity.is_reached(
        max_overlap, col("size"), col("other_size")
    )
    endpoint_cols = named_columns(a="least(node, other)", b="greatest(node, other)")
    return (
        pairs.filter(can_meet_threshold)
        .filter("node <> other")
        .select(*endpoint_cols)
        .distinct()
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of multi-component buckets, with their component and the bucket's largest.

    Excludes members whose overlap upper bound (``reach``) cannot meet the threshold even against
    the bucket's smallest member.
    """
    labelled_members = _map_to_components(
        members.withColumn("component", col("node")), "component", components
    )
    component_stats = labelled_members.groupBy("bucket", "component").agg(
        *named_columns(count="count(*)", size="min(size)")
    )
    agg_exprs = named_columns(
        largest="max(struct(count, component)).component",
        pairs="double(sum(count) - max(count)) * sum(count)",
        slices=f"ceil(sum(count) / {_MEMBERS_PER_SLICE})",
        smallest="min(size)",
    )
    bucket_stats = component_stats.groupBy("bucket").agg(*agg_exprs).filter("pairs > 0")
    can_meet_threshold = similarity.is_reached(
        col("reach"), col("size"), col("smallest")
    )
    return lookup(labelled_members, bucket_stats, "bucket", "inner").filter(
        can_meet_threshold
    )


@materialized
def _bucket_by_rare_shingles(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket each node by every shingle that could be the rarest it shares with a near-duplicate.

    ``reach`` counts the node's shingles from that one up to its most frequent, which is an upper
    bound on the pair's overlap. A text with enough shingles unique to it gets no bucket.
    """
    shingle_cols = named_columns(
        size="bigint(size(shingles))", bucket="explode(shingles)"
    )
    shingles = profiles.select("node", *shingle_cols)
    shared_shingles = shingles.groupBy("bucket").count().filter("count > 1")
    max_overlap_expr = (
        "bigint(row_number() OVER (PARTITION BY node ORDER BY count DESC, bucket))"
    )
    return (
        lookup(shingles, shared_shingles, "bucket", "inner")
        .select("node", "size", "bucket", *named_columns(reach=max_overlap_expr))
        .filter(similarity.is_reached(col("reach"), col("size"), col("reach")))
    )


def _map_to_components(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Replace node ids in ``node_col`` with their component ids, leaving unmatched ids unchanged."""
    joined = lookup(df, components.toDF(node_col, "new_name"), node_col)
    return joined.withColumn(node_col, coalesce("new_name", node_col)).drop("new_name")
