"""Connected components by randomized contraction.

Each iteration ranks the nodes in a new pseudo-random order, labels every node with the
lowest-ranked node nearby, and merges nodes that share a label. This removes a constant fraction of
the nodes in expectation, so even a long chain converges in a logarithmic number of iterations,
each on a smaller graph than the last (based on Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame

from coldlane.functions.columns import columns_except, named_columns
from coldlane.operators.joins import lookup
from coldlane.operators.lineage import materialize, materialized


@materialized
def connected_components(links: DataFrame) -> DataFrame:
    """Label the components of an undirected graph with edges in non-null columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node linked to another. The label is one of the
    component's nodes. Neighbors are only ever aggregated, so high-degree nodes do not cause skew.
    """
    links = materialize(_deduplicate_edges(links))
    mappings = []
    while not links.isEmpty():
        mapping = materialize(_choose_labels(links, seed=len(mappings)))
        mappings.append(mapping)
        links = materialize(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(links, "a", mapping), "b", mapping)
            )
        )

    if not mappings:
        return links.select(*named_columns(node="a", component="b"))
    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = _relabel_nodes(previous_mapping, "component", components)
    return components


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a <> b")
        .select(*named_columns(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )


def _choose_labels(links: DataFrame, seed: int) -> DataFrame:
    """Label each node with its minimum-hash neighbor or that neighbor's, whichever hashes lower.

    Looking two hops ahead gives a hub and all its spokes the same label in a single iteration.
    """
    ranked_neighbor = f"struct(xxhash64({seed}, neighbor) AS place, neighbor AS node)"
    first_hop = (
        links.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")
        .groupBy("node")
        .agg(*named_columns(near=f"min({ranked_neighbor})"))
    )
    second_hop = first_hop.select(*named_columns(via="node", far="near"))
    return lookup(
        first_hop.select("*", *named_columns(via="near.node")), second_hop, "via"
    ).select("node", *named_columns(component="least(near, far).node"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmapped nodes unchanged."""
    labels_df = mapping.toDF(column, "_new_name")
    relabeled = named_columns(**{column: f"coalesce(_new_name, {column})"})
    return lookup(df, labels_df, column).select(*columns_except(df, column), *relabeled)
