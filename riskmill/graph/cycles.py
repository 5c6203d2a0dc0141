"""Strongly connected components, used to detect circular money flows."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN
from riskmill.functions import from_cents, to_cents
from riskmill.graph.links import (
    Grouping,
    add_reverse_edges,
    find_hub_nodes,
    hubs,
    aggregate_and_save_edges,
    build_transfer_edges,
)
from riskmill.operators.skew import skew_join
from riskmill.sinks.scratch import MaterializedTable, ScratchSpace

# Trimming continues while each iteration retains at most this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.7


def strongly_connected_components(
    edges: MaterializedTable, scratch: ScratchSpace
) -> DataFrame:
    """Return (node, label) rows in which mutually reachable nodes share a label.

    Computes each node's minimum ancestor and minimum descendant. If the two are the same node,
    that node labels the component. Nodes that differ in either value cannot share a cycle, so the edges
    between them are dropped, and the search repeats on all remaining subgraphs in parallel. A node that is
    not on a cycle has either no row or a unique label.
    """
    hot_keys = find_hub_nodes(edges)
    component_dfs = [edges.rows.selectExpr("src AS node", "dst AS label").limit(0)]
    while edges.count:
        reachability_df = _find_min_ancestor_and_descendant(edges, scratch)
        component_dfs.append(
            reachability_df.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS label"
            )
        )
        subgraphs_df = reachability_df.filter("ancestor != descendant").select(
            "node", F.struct("ancestor", "descendant")
        )
        internal_edges_df = skew_join(
            edges.rows, subgraphs_df.toDF("src", "piece"), ["src"], busy=hot_keys
        )
        internal_edges_df = skew_join(
            internal_edges_df,
            subgraphs_df.toDF("dst", "dst_piece"),
            ["dst"],
            busy=hot_keys,
        ).filter("piece = dst_piece")
        edges = _trim_sources_and_sinks(
            scratch.save(internal_edges_df.select("src", "dst")), scratch
        )
    return reduce(DataFrame.unionByName, component_dfs)


def find_circular_flow_groups(
    staged_df: DataFrame, min_amount: float = DEFAULT_SCREEN.large_amount
) -> DataFrame:
    """Return the accounts in each group whose members are all mutually reachable through large transfers."""
    scratch = ScratchSpace(staged_df.sparkSession, "circular-flows")
    transfers_df = build_transfer_edges(staged_df).filter(F.col("amount") >= min_amount)
    edges = _trim_sources_and_sinks(
        aggregate_and_save_edges(
            transfers_df,
            scratch,
            transfers=F.count("*"),
            cents=F.sum(to_cents("amount")),
        ),
        scratch,
    )
    accounts_df = Grouping.of(
        strongly_connected_components(edges, scratch), edges, scratch
    ).by_account()
    return accounts_df.filter("size > 1").select(
        "account",
        F.col("name").alias("flow_group"),
        F.col("size").alias("group_size"),
        F.col("transfers").alias("inner_transfers"),
        from_cents("cents").alias("inner_amount"),
    )


def _trim_sources_and_sinks(
    edges: MaterializedTable, scratch: ScratchSpace
) -> MaterializedTable:
    """Replace ``edges`` with those between nodes of nonzero in- and out-degree. Few remain in a payment network."""
    hot_keys = find_hub_nodes(edges)
    previous_count = math.inf
    while 0 < edges.count <= _TRIM_RATIO_THRESHOLD * previous_count:
        trimmed_df = edges.rows
        transit_nodes_df = (
            add_reverse_edges(trimmed_df)
            .groupBy("src")
            .agg(F.expr("min(forward) != max(forward) AS relays"))
            .filter("relays")
        )
        for endpoint in ("src", "dst"):
            trimmed_df = skew_join(
                trimmed_df,
                transit_nodes_df.select(F.col("src").alias(endpoint)),
                [endpoint],
                "left_semi",
                hot_keys,
            )
        previous_count = edges.count
        edges = scratch.advance(edges, trimmed_df)
    return edges


def _find_min_ancestor_and_descendant(
    edges: MaterializedTable, scratch: ScratchSpace
) -> DataFrame:
    """Return each node's minimum ``ancestor`` and ``descendant`` in hash order, including the node itself.

    Besides propagating values along edges, each node pulls values from its current ancestor and descendant
    (pointer jumping) and pushes its own to those of the previous iteration. With these shortcuts, a chain of
    n accounts converges in about 2 log2(n) iterations instead of n.
    """
    bidirectional_df = add_reverse_edges(
        edges.rows.select(
            *[_hashed_sort_key(endpoint).alias(endpoint) for endpoint in ("src", "dst")]
        )
    )
    changed_count = F.expr(
        "count_if(ancestor != old_ancestor OR descendant != old_descendant)"
    )
    initial_df = bidirectional_df.groupBy(F.col("dst").alias("node")).agg(
        F.expr("min(least(dst, if(forward, src, NULL))) AS ancestor"),
        F.expr("min(least(dst, if(forward, NULL, src))) AS descendant"),
    )
    state = scratch.save(
        initial_df.selectExpr("*", "node AS old_ancestor", "node AS old_descendant"),
        changed=changed_count,
    )
    while state.totals["changed"]:
        current_df = state.rows.select("node", "ancestor", "descendant")
        augmented_edges_df = bidirectional_df.union(
            current_df.selectExpr(
                "stack(2, ancestor, node, true, descendant, node, false)"
            )
        )
        hot_keys = hubs(augmented_edges_df, "src", edges.count + 2 * state.count)
        pulled_df = skew_join(
            augmented_edges_df,
            current_df.withColumnRenamed("node", "src"),
            ["src"],
            busy=hot_keys,
        ).selectExpr(
            "dst AS node",
            "if(forward, ancestor, NULL) AS ancestor",
            "if(forward, NULL, descendant) AS descendant",
        )
        pushed_df = state.rows.selectExpr(
            "stack(2, old_descendant, ancestor, NULL, old_ancestor, NULL, descendant)"
        )
        baseline_df = current_df.selectExpr(
            "*", "ancestor AS old_ancestor", "descendant AS old_descendant"
        )
        candidates_df = baseline_df.unionByName(
            pulled_df.union(pushed_df), allowMissingColumns=True
        )
        next_state_df = candidates_df.groupBy("node").agg(
            *[F.min(name).alias(name) for name in baseline_df.columns[1:]]
        )
        state = scratch.advance(state, next_state_df, changed=changed_count)
    return state.rows.selectExpr(
        *[f"{column}.name AS {column}" for column in ("node", "ancestor", "descendant")]
    )


def _hashed_sort_key(account: str) -> Column:
    """Wrap an account in a struct that keeps its ``name`` but sorts by a deterministic hash.

    Sequentially numbered accounts would otherwise be the worst case for minimum-label propagation.
    """
    return F.struct(F.xxhash64(account).alias("place"), F.col(account).alias("name"))
