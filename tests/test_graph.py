"""Test graph algorithms against pure-Python reference results on random graphs and worst-case topologies."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from riskmill.graph import communities, components, cycles, propagation, tracing
from riskmill.operators.scoring import score_payments
from riskmill.queries import inputs
from riskmill.sinks.scratch import ScratchSpace
from tests.support import SUSPICIOUS_OVERRIDES, bag, make_payment, make_raw_df, rows


def transfers(spark, edges):
    """Build and score large, suspicious transfers from (sender, receiver) or (sender, receiver, overrides) edges."""
    return score_payments(
        make_raw_df(
            spark,
            [
                make_payment(
                    nameOrig=src, nameDest=dst, amount=2e5, **SUSPICIOUS_OVERRIDES
                )
                | dict(*overrides)
                for src, dst, *overrides in edges
            ],
        )
    )


def chain(prefix, length):
    return list(pairwise(f"{prefix}{n:04d}" for n in range(length)))


def random_edges(num_nodes, num_edges, seed=0):
    rng = random.Random(seed)
    return [
        tuple(f"R{n}" for n in rng.sample(range(num_nodes), 2))
        for _ in range(num_edges)
    ]


def find_reachable_nodes(edges):
    """Map each node to the set of nodes reachable from it, including itself."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        reachable[start], frontier = {start}, {start}
        while (
            frontier := {dst for src in frontier for dst in successors[src]}
            - reachable[start]
        ):
            reachable[start] |= frontier
    return reachable


def add_reverse_edges(edges):
    return edges + [(dst, src) for src, dst in edges]


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records each intermediate DataFrame written by ScratchSpace.save."""
    saved_dfs, original_save = [], ScratchSpace.save

    def save_spy(scratch, df, **metrics):
        saved_dfs.append(df)
        return original_save(scratch, df, **metrics)

    monkeypatch.setattr(ScratchSpace, "save", save_spy)
    return saved_dfs


def test_connected_components_converge_in_few_passes_across_topologies(
    spark, busy_from, passes
):
    busy_from(100)
    edges = (
        chain("L", 500) + [("hub", f"S{n}") for n in range(400)] + random_edges(150, 90)
    )
    networks_df = components.suspicious_networks(transfers(spark, edges))
    expected = [
        (node, min(component), len(component))
        for node, component in find_reachable_nodes(add_reverse_edges(edges)).items()
    ]
    assert sorted(rows(networks_df, "account", "network", "network_size")) == sorted(
        expected
    )
    assert len(passes) <= 18


def test_circular_flow_groups_match_strongly_connected_components(spark, passes):
    ring = [*chain("O", 150), ("O0149", "O0000")]
    bridge = [("O0007", "B0000"), *chain("B", 6), ("B0005", "T0000")]
    edges = ring + bridge + add_reverse_edges(chain("T", 80)) + random_edges(30, 40)
    reachable = find_reachable_nodes(edges)
    scc_by_node = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }
    expected = [
        (node, min(scc), len(scc), sum(src in scc and dst in scc for src, dst in edges))
        for node, scc in scc_by_node.items()
        if len(scc) > 1
    ]
    assert sorted(
        rows(
            cycles.find_circular_flow_groups(transfers(spark, edges)).drop(
                "inner_amount"
            )
        )
    ) == sorted(expected)
    assert len(passes) <= 70


def test_fund_tracing_shortcuts_long_paths_and_respects_time_order(spark, passes):
    rng = random.Random(5)
    temporal_edges = [
        (src, dst, 10 + hop // 3, hop == 0)
        for hop, (src, dst) in enumerate(chain("L", 300))
    ]
    temporal_edges += [(f"side{n}", f"L{n:04d}", 1, False) for n in range(300)]
    temporal_edges += [("L0299", "too early", 10, False), ("L0001", "R0", 10, False)]
    temporal_edges += [
        (src, dst, rng.randrange(8, 16), False) for src, dst in random_edges(40, 160)
    ]
    earliest_arrival = {}
    while updates := {
        dst: step
        for src, dst, step, is_fraud in temporal_edges
        if (is_fraud or earliest_arrival.get(src, 999) <= step)
        and step < earliest_arrival.get(dst, 999)
    }:
        earliest_arrival |= updates

    edges = [
        (src, dst, {"step": step, "isFraud": int(is_fraud)})
        for src, dst, step, is_fraud in temporal_edges
    ]
    traced_df = tracing.trace_fraud_funds(transfers(spark, edges), plain_hops=0)
    assert dict(rows(traced_df, "account", "first_step")) == earliest_arrival
    assert "L0299" in earliest_arrival and "too early" not in earliest_arrival
    assert len(passes) <= 30


def test_risk_propagation_weights_by_amount_and_restarts_at_seeds(spark):
    edges = [
        ("victim", "mule", {"isFraud": 1}),
        ("mule", "a", {"amount": 30}),
        ("mule", "b", {"amount": 10}),
    ]
    edges += [("a", "b")]
    risk_by_account = dict(
        rows(
            propagation.propagate_risk(transfers(spark, edges), passes=2, damping=0.8),
            "account",
            "risk",
        )
    )
    assert risk_by_account == pytest.approx(
        {"victim": 0, "mule": 0.36, "a": 0.12, "b": 0.52}
    )


def test_risk_is_zero_without_fraud(spark):
    risk_df = propagation.propagate_risk(transfers(spark, [("a", "b")]), passes=2)
    assert sorted(rows(risk_df)) == [("a", False, 0.0), ("b", False, 0.0)]


def test_planted_communities_are_recovered_despite_hub_and_ranked_by_suspicious_rate(
    spark,
):
    cliques = [[f"K{clique_idx}-{n}" for n in range(6)] for clique_idx in range(8)]
    benign_overrides = {"amount": 5, "newbalanceOrig": 1}
    edges = [
        (src, dst, {} if edge_idx < 2 * clique_idx else benign_overrides)
        for clique_idx, clique in enumerate(cliques)
        for edge_idx, (src, dst) in enumerate(combinations(clique, 2))
    ]
    edges += [(left[1], right[2]) for left, right in pairwise(cliques)]
    edges += [("hub", clique[3]) for clique in cliques] + [
        ("hub", f"shop{n}", benign_overrides) for n in range(40)
    ]
    actual = {
        row.account: row[1:]
        for row in communities.detect_account_communities(
            transfers(spark, edges)
        ).collect()
    }

    for clique_idx, clique in enumerate(cliques):
        rank = 8 - clique_idx if clique_idx else 9
        assert {actual[account] for account in clique} == {
            (clique[0], 6, 15, 2 * clique_idx, 2 * clique_idx / 15, rank)
        }
    assert actual["hub"] == ("hub", 41, 40, 0, 0.0, 8)


def test_communities_cover_all_nodes_are_connected_and_have_high_modularity(
    spark, small_dir
):
    scored_df = inputs.scored(spark, small_dir)
    transfers_df = scored_df.filter(
        "transaction_type = 'TRANSFER' AND origin_account != dest_account"
    )
    edges = rows(transfers_df, "origin_account", "dest_account")
    memberships = rows(
        communities.detect_account_communities(scored_df), "account", "community"
    )
    community_by_node = dict(memberships)
    assert sorted(account for account, _ in memberships) == sorted(
        {node for edge in edges for node in edge}
    )

    internal_edges = [
        (src, dst)
        for src, dst in edges
        if community_by_node[src] == community_by_node[dst]
    ]
    reachable = find_reachable_nodes(add_reverse_edges(internal_edges))
    assert all(
        community_id == min(reachable.get(account, {account}))
        for account, community_id in memberships
    )
    volumes = Counter(community_by_node[node] for edge in edges for node in edge)
    assert (
        len(internal_edges) / len(edges)
        - sum((volume / 2 / len(edges)) ** 2 for volume in volumes.values())
        > 0.75
    )


def test_communities_are_independent_of_input_partitioning(spark):
    scored_df = transfers(spark, random_edges(30, 45))
    assert bag(communities.detect_account_communities(scored_df.repartition(5))) == bag(
        communities.detect_account_communities(scored_df)
    )


def test_chain_with_increasing_weights_is_clustered_in_logarithmic_passes(
    spark, monkeypatch
):
    merge_counts = Counter()
    original_merge = communities._merge_clusters
    for length in (24, 200):
        monkeypatch.setattr(
            communities,
            "_merge_clusters",
            lambda *args, **kwargs: merge_counts.update([length])
            or original_merge(*args, **kwargs),
        )
        scratch = ScratchSpace(spark, "chain")
        edges = scratch.save(
            spark.range(length).selectExpr(
                "id AS src", "id + 1 AS dst", "id + 1 AS weight"
            )
        )
        community_by_node = dict(
            rows(communities.detect_modularity_communities(edges, scratch, "weight"))
        )
        community_pairs = [
            (community_by_node[src], community_by_node[src + 1])
            for src in range(length)
            for _ in range(src + 1)
        ]
        null_model_fraction = sum(
            (volume / 2 / len(community_pairs)) ** 2
            for volume in Counter(
                community_id for pair in community_pairs for community_id in pair
            ).values()
        )
        assert (
            sum(left == right for left, right in community_pairs) / len(community_pairs)
            - null_model_fraction
            >= 0.55
        )
        assert merge_counts[length] <= 2 * length.bit_length()
