"""Connected components by iterative graph contraction, used to find networks of suspicious transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.graph.links import (
    Grouping,
    add_reverse_edges,
    find_hub_nodes,
    resolve_merged_labels,
    contract_graph,
    aggregate_and_save_edges,
    build_transfer_edges,
)
from riskmill.sinks.scratch import MaterializedTable, ScratchSpace


def connected_components(edges: MaterializedTable, scratch: ScratchSpace) -> DataFrame:
    """Return a (node, label) row for every node with an edge. Nodes connected by a path share a label.

    Each iteration merges every node into the minimum of itself and its neighbours under a random ordering
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The graph shrinks
    geometrically regardless of its shape, so the number of iterations is logarithmic even for a long chain.
    Each ordering is used twice, which lets a hub also merge with the neighbours that sort before it.
    """
    merge_history = []
    while True:
        leaders_df = _select_representatives(edges.rows, seed=len(merge_history) // 2)
        hot_keys = find_hub_nodes(edges)
        merge_history.append((leaders_df, hot_keys))
        edges = scratch.save(
            contract_graph(
                edges.rows.select("src", "dst"), leaders_df, hot_keys
            ).distinct()
        )
        if not edges.count:
            return resolve_merged_labels(merge_history)


def suspicious_networks(scored_df: DataFrame) -> DataFrame:
    """Group accounts connected by suspicious transfers, so that related alerts become one case."""
    scratch = ScratchSpace(scored_df.sparkSession, "suspicious-networks")
    transfers_df = build_transfer_edges(scored_df).filter("is_suspicious")
    edges = aggregate_and_save_edges(
        transfers_df,
        scratch,
        transfers=F.count("*"),
        frauds=F.expr("count_if(is_fraud = 1)"),
    )
    networks = Grouping.of(connected_components(edges, scratch), edges, scratch)
    return networks.by_account().selectExpr(
        "account",
        "name AS network",
        "size AS network_size",
        "transfers AS network_transfers",
        "frauds AS network_frauds",
    )


def _select_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    min_hash_neighbour = F.expr(f"min_by(dst, xxhash64(dst, {seed})) AS dst")
    return (
        add_reverse_edges(edges_df)
        .groupBy("src")
        .agg(min_hash_neighbour)
        .selectExpr(
            "src AS node",
            f"if(xxhash64(dst, {seed}) < xxhash64(src, {seed}), dst, src) AS leader",
        )
    )
