"""Edge tables with ``src`` and ``dst`` columns, and the tools that all graph jobs share."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.operators import skew
from riskmill.operators.skew import LANE, HotKeys, skew_join, get_shuffle_partitions
from riskmill.sinks.scratch import MaterializedTable, ScratchSpace


def build_transfer_edges(staged: DataFrame) -> DataFrame:
    """The transfers between two different, known accounts, leading from ``src`` to ``dst``."""
    transfers = staged.filter(
        "transaction_type = 'TRANSFER' AND origin_account != dest_account"
    )
    return transfers.withColumnsRenamed(
        {"origin_account": "src", "dest_account": "dst"}
    )


def aggregate_and_save_edges(
    links: DataFrame, scratch: ScratchSpace, **measures: Column
) -> MaterializedTable:
    """Merge parallel links into distinct edges that carry the given additive aggregates."""
    return scratch.save(
        links.groupBy("src", "dst").agg(
            *[value.alias(name) for name, value in measures.items()]
        )
    )


def add_reverse_edges(edges: DataFrame, *keep: str) -> DataFrame:
    """Every edge in its own direction, marked ``forward``, and reversed."""
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)", *keep
    )


def hubs(rows: DataFrame, column: str, at_most: int) -> HotKeys:
    """The busy values of a column. No job is run if ``at_most`` rows per value are too few to matter."""
    return HotKeys.find(rows, [column]) if at_most >= skew.BUSY_ROWS else HotKeys()


def find_hub_nodes(edges: MaterializedTable) -> HotKeys:
    """The nodes with very many edges, in either direction."""
    return hubs(add_reverse_edges(edges.rows), "src", edges.count)


def relabel_edges(edges: DataFrame, labels: DataFrame, busy: HotKeys) -> DataFrame:
    """Replace both ends of every edge by their labels, given as (node, label) rows."""
    for end in ("src", "dst"):
        edges = (
            skew_join(edges, labels.toDF(end, "_label"), [end], busy=busy)
            .drop(end)
            .withColumnRenamed("_label", end)
        )
    return edges


def contract_graph(edges: DataFrame, leaders: DataFrame, busy: HotKeys) -> DataFrame:
    """The undirected edges that are left when every node is merged into its leader, smaller end first."""
    crossing = relabel_edges(edges, leaders, busy).filter("src != dst")
    return crossing.withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def resolve_merged_labels(merges: Sequence[tuple[DataFrame, HotKeys]]) -> DataFrame:
    """Where each original ``node`` ended up, as its ``label``, given every pass's (node, leader) rows and busy leaders.

    The passes are joined from the last to the first, so only the final join is of full size.
    """
    labels = merges[-1][0].toDF("node", "label")
    for leaders, busy in reversed(merges[:-1]):
        followed = skew_join(
            leaders, labels.toDF("leader", "label"), ["leader"], "left", busy
        )
        labels = followed.selectExpr("node", "coalesce(label, leader) AS label")
    return labels


class Adjacency:
    """Edges laid out once by source, so that each pass of an iteration shuffles only node values.

    The edges of a hub are spread over many tasks. A lost cache block is rebuilt from the saved table.
    """

    def __init__(self, edges: MaterializedTable):
        self.hubs = hubs(edges.rows, "src", edges.count)
        spread = self.hubs.spread(edges.rows, ["src"])
        self._edges = spread.repartition(
            get_shuffle_partitions(spread), "src", LANE
        ).sortWithinPartitions("src", LANE)

    def __enter__(self) -> Adjacency:
        self._edges.persist()
        return self

    def __exit__(self, *error) -> None:
        self._edges.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """The edges that leave each ``node`` of ``values``, with that node's other columns attached."""
        return self._edges.join(
            self.hubs.replicate(values.withColumnRenamed("node", "src"), ["src"]),
            ["src", LANE],
        )


@dataclass(frozen=True)
class Grouping:
    """Accounts by group label, and one row per group with its ``name``, ``size`` and inner measures."""

    members: MaterializedTable
    groups: DataFrame

    @classmethod
    def of(
        cls, labels: DataFrame, edges: MaterializedTable, scratch: ScratchSpace
    ) -> Grouping:
        """Name each group of (node, label) rows after its smallest account, and add up the edges inside it.

        This ends the search for the labels, so the tables of its passes are freed.
        """
        members = scratch.save(labels.toDF("account", "label"))
        scratch.keep_only(members, edges)
        measures = [name for name in edges.rows.columns if name not in ("src", "dst")]
        inner = relabel_edges(edges.rows, members.rows, find_hub_nodes(edges)).filter(
            "src = dst"
        )
        parts = members.rows.unionByName(
            inner.selectExpr("src AS label", *measures), allowMissingColumns=True
        )
        totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
        identity = F.min("account").alias("name"), F.count("account").alias("size")
        return cls(members, parts.groupBy("label").agg(*identity, *totals))

    def by_account(self) -> DataFrame:
        """Every account with the columns of its group. One giant group is the usual case."""
        giants = hubs(self.members.rows, "label", self.members.count)
        return skew_join(self.members.rows, self.groups, ["label"], busy=giants)
