"""Community detection: find groups of accounts that transact with each other far more than expected by chance."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.functions import ratio
from riskmill.graph.links import (
    Grouping,
    add_reverse_edges,
    find_hub_nodes,
    resolve_merged_labels,
    hubs,
    contract_graph,
    aggregate_and_save_edges,
    build_transfer_edges,
)
from riskmill.operators.ordering import with_running_totals
from riskmill.operators.skew import HotKeys, skew_join
from riskmill.sinks.scratch import MaterializedTable, ScratchSpace


def detect_modularity_communities(
    edges: MaterializedTable, scratch: ScratchSpace, weight: str
) -> DataFrame:
    """Return a (node, label) row for every node, with labels chosen to increase the undirected graph's modularity.

    Uses greedy merging (Clauset, Newman and Moore, 2004), with many merges per iteration. A cluster is a
    struct of its ``volume`` (total weighted degree) and its ``founder`` (a representative node), so
    the inter-cluster edges hold all the state an iteration needs. A cluster that no merge would improve is
    final and is removed from the graph. Only adjacent clusters merge, so every community is connected.
    """
    hot_keys = find_hub_nodes(edges)
    assignments = scratch.save(
        _initialize_clusters(edges.rows, weight, hot_keys), volume=F.sum("volume")
    )
    total_volume = assignments.totals["volume"]
    cluster_edges = None
    merge_history = []
    while True:
        leaders_df = assignments.rows.select("node", "leader")
        merge_history.append(
            (leaders_df, hubs(leaders_df, "leader", assignments.count))
        )
        contracted_df = contract_graph(
            (cluster_edges or edges).rows.select("src", "dst", weight),
            leaders_df,
            hot_keys,
        )
        cluster_edges = scratch.advance(
            cluster_edges,
            contracted_df.groupBy("src", "dst").agg(F.sum(weight).alias(weight)),
        )
        if not cluster_edges.count:
            return resolve_merged_labels(merge_history).selectExpr(
                "node", "label.founder AS label"
            )
        hot_keys = find_hub_nodes(cluster_edges)
        assignments = scratch.save(
            _merge_clusters(
                cluster_edges.rows,
                weight,
                total_volume,
                hot_keys,
                seed=len(merge_history),
            )
        )


def detect_account_communities(scored_df: DataFrame) -> DataFrame:
    """Assign every account in the transfer network to a community, ranked by its share of suspicious transfers.

    A community is identified by its minimum account name, and its metrics cover only transfers between its members.
    Rank 1 is the highest share; ties are broken by transfer count, descending.
    """
    scratch = ScratchSpace(scored_df.sparkSession, "communities")
    edges = aggregate_and_save_edges(
        build_transfer_edges(scored_df),
        scratch,
        transfers=F.count("*"),
        flagged=F.count_if("is_suspicious"),
    )
    grouping = Grouping.of(
        detect_modularity_communities(edges, scratch, weight="transfers"),
        edges,
        scratch,
    )
    communities = scratch.save(
        grouping.groups.withColumn(
            "share", F.coalesce(ratio("flagged", "transfers"), F.lit(0.0))
        )
    )
    return (
        replace(grouping, groups=_rank_communities(communities.rows))
        .by_account()
        .selectExpr(
            "account",
            "name AS community",
            "size AS community_size",
            "transfers AS community_transfers",
            "flagged AS community_flagged",
            "share AS suspicious_share",
            "rank AS community_rank",
        )
    )


def _initialize_clusters(edges_df: DataFrame, weight: str, busy: HotKeys) -> DataFrame:
    """Return each node's volume and initial cluster. Most nodes are leaves, which always join their only neighbour."""
    target = F.expr("if(min(dst) = max(dst), min(dst), node) AS target")
    endpoints_df = add_reverse_edges(edges_df, weight).withColumnRenamed("src", "node")
    targets_df = endpoints_df.groupBy("node").agg(F.sum(weight).alias("volume"), target)
    clusters_df = targets_df.groupBy("target").agg(
        F.expr("struct(sum(volume) AS volume, target AS founder) AS leader")
    )
    return skew_join(targets_df, clusters_df, ["target"], busy=busy).select(
        "node", "volume", "leader"
    )


def _merge_clusters(
    ties: DataFrame, weight: str, total_volume: int, busy: HotKeys, seed: int
) -> DataFrame:
    """Run one merge iteration, mapping each cluster with a positive modularity gain to its new cluster.

    ``ties`` holds the inter-cluster edges. A cluster's partner is the neighbour with the highest modularity gain.
    It merges into that partner only if it outranks both the partner and every cluster that selected it, so a merge
    target never merges into another cluster in the same iteration. A cluster that no other selected ranks highest.
    The rest are ranked by a hash reseeded every iteration, so a constant fraction of even a long chain merges each time.
    """
    modularity_gain = (
        F.col(weight) - F.expr("double(src.volume) * dst.volume") / total_volume
    )
    partners_df = (
        add_reverse_edges(ties, weight)
        .filter(modularity_gain > 0)
        .groupBy("src")
        .agg(
            F.max(F.struct(modularity_gain, F.xxhash64("dst"), "dst"))["dst"].alias(
                "partner"
            )
        )
    )
    ranked_df = (
        partners_df.selectExpr(
            "stack(2, src, partner, false, partner, NULL, true) AS (node, partner, wanted)"
        )
        .groupBy("node")
        .agg(
            F.max("partner").alias("partner"),
            F.expr(f"if(any(wanted), xxhash64(node, {seed}), {2**63 - 1}) AS rank"),
        )
    )
    proposals_sql = "stack(2, node, partner, rank, NULL, partner, NULL, NULL, rank) AS (node, partner, rank, rival)"
    can_merge_sql = f"max(rank) > greatest(max(rival), xxhash64(max(partner), {seed}))"
    targets_df = (
        ranked_df.selectExpr(proposals_sql)
        .groupBy("node")
        .agg(F.expr(f"if({can_merge_sql}, max(partner), node) AS target"))
    )
    clusters_df = targets_df.groupBy("target").agg(
        F.expr("struct(sum(node.volume) AS volume, target.founder) AS leader")
    )
    return skew_join(targets_df, clusters_df, ["target"], busy=busy).select(
        "node", "leader"
    )


def _rank_communities(communities_df: DataFrame) -> DataFrame:
    rank_columns = ["share", "transfers"]
    tie_counts_df = communities_df.groupBy(*rank_columns).agg(
        F.count("*").alias("tied")
    )
    cumulative_df = with_running_totals(
        tie_counts_df, [], rank_columns, {"down_to_here": "tied"}, descending=True
    )
    return skew_join(
        communities_df,
        cumulative_df.selectExpr(*rank_columns, "down_to_here - tied + 1 AS rank"),
        rank_columns,
    )
