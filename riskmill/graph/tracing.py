"""Trace fraudulent funds through the transfer graph in time order."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.functions import from_cents, to_cents
from riskmill.graph.links import Adjacency, hubs, build_transfer_edges
from riskmill.operators.skew import skew_join
from riskmill.sinks.scratch import MaterializedTable, ScratchSpace

# Most paths end within this many hops. Shortcut edges are only worth building for longer ones.
DEFAULT_LINEAR_HOPS = 10


def trace_fraud_funds(
    staged_df: DataFrame, plain_hops: int = DEFAULT_LINEAR_HOPS
) -> DataFrame:
    """Return every account reachable by tainted funds, with its earliest arrival hour and tainted amount.

    A transfer is tainted if it is fraudulent, or if its sender had received a tainted transfer by that hour.
    Each iteration expands only the accounts whose earliest arrival just improved, until the frontier is empty.
    """
    scratch = ScratchSpace(staged_df.sparkSession, "fraud-trail")
    edges_df = build_transfer_edges(staged_df).filter(
        "amount > 0 AND step_hour IS NOT NULL"
    )
    transfers = scratch.save(
        edges_df.groupBy(
            "src", "dst", "step_hour", F.expr("is_fraud <=> 1 AS fraud")
        ).agg(F.count("*").alias("transfers"), F.sum(to_cents("amount")).alias("cents"))
    )
    fraud_df = transfers.rows.filter("fraud")
    frontier_size = F.count_if("fresh")
    recipients_df = fraud_df.groupBy(F.col("dst").alias("node")).agg(
        F.min("step_hour").alias("since")
    )
    reached = scratch.save(
        recipients_df.withColumn("fresh", F.lit(True)), fresh=frontier_size
    )
    shortcuts = _ShortcutEdges(transfers, scratch)

    with Adjacency(transfers) as adjacency:
        for hop in count():
            if not reached.totals["fresh"]:
                break
            frontier_df = reached.rows.filter("fresh").drop("fresh")
            arrivals_df = (
                adjacency.send(frontier_df)
                .filter("since <= step_hour")
                .select("dst", "step_hour")
            )
            if hop >= plain_hops:
                shortcuts.double()
                arrivals_df = arrivals_df.union(shortcuts.follow(frontier_df))
            reached = scratch.advance(
                reached,
                _merge_earliest_arrivals(reached.rows, arrivals_df),
                fresh=frontier_size,
            )

    outgoing_df = skew_join(
        transfers.rows.filter("NOT fraud"),
        reached.rows.selectExpr("node AS src", "since"),
        ["src"],
        busy=adjacency.hubs,
    )
    tainted_df = fraud_df.unionByName(
        outgoing_df.filter("since <= step_hour").drop("since")
    )
    return tainted_df.groupBy(F.col("dst").alias("account")).agg(
        F.min("step_hour").alias("first_step"),
        F.sum("transfers").alias("tainted_transfers"),
        from_cents(F.sum("cents")).alias("tainted_amount"),
        F.bool_or("fraud").alias("direct"),
    )


def _merge_earliest_arrivals(
    reached_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Merge in (account, hour) arrivals, keeping the earliest per account and flagging new or updated accounts."""
    existing_df = reached_df.selectExpr("node", "since", "since AS known_since")
    return (
        existing_df.unionByName(
            arrivals_df.toDF("node", "since"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.min("since").alias("since"),
            F.expr("NOT min(since) <=> min(known_since) AS fresh"),
        )
    )


class _ShortcutEdges:
    """Paths of 2, 4, 8... transfers as single edges: funds in ``src`` by ``departure`` reach ``dst`` by ``arrival``.

    Path doubling prepends one predecessor to each path, preferring the earliest to arrive at its source,
    so the number of paths of each length never exceeds the number of transfers. Every shortcut represents
    a real path, so shortcuts speed up long traversals without changing the result.
    """

    def __init__(self, transfers: MaterializedTable, scratch: ScratchSpace):
        self._scratch = scratch
        self._longest = transfers.rows.selectExpr(
            "src", "dst", "step_hour AS departure", "step_hour AS arrival"
        )
        self._longest_count = transfers.count
        self._all, self._count = self._longest.limit(0), 0
        # Cap the doublings: cycles could extend paths indefinitely, but no path needs more hops than there are edges.
        self._doublings_left = transfers.count.bit_length()

    def double(self) -> None:
        if not (self._longest_count and self._doublings_left):
            return
        self._doublings_left -= 1
        paths_df = self._longest
        hot_keys = hubs(self._longest, "src", self._longest_count)
        arrivals_df = paths_df.groupBy(F.col("dst").alias("src")).agg(
            F.min("arrival").alias("fed_at")
        )
        # Rank paths with no predecessor of their own last, since choosing one would end the doubling.
        best_path = F.expr(
            "min(struct((fed_at <= departure) IS NOT TRUE, arrival, departure, src)) AS before"
        )
        prefixes_df = (
            skew_join(paths_df, arrivals_df, ["src"], "left", hot_keys)
            .groupBy("dst")
            .agg(best_path)
            .toDF("src", "before")
        )
        doubled_df = skew_join(paths_df, prefixes_df, ["src"], busy=hot_keys).filter(
            "before.arrival <= departure"
        )
        saved = self._scratch.save(
            doubled_df.selectExpr("before.src", "dst", "before.departure", "arrival")
        )
        self._longest, self._longest_count = saved.rows, saved.count
        self._all, self._count = (
            self._all.unionByName(saved.rows),
            self._count + saved.count,
        )

    def follow(self, frontier_df: DataFrame) -> DataFrame:
        sources_df = frontier_df.withColumnRenamed("node", "src")
        matched_df = skew_join(
            self._all, sources_df, ["src"], busy=hubs(self._all, "src", self._count)
        )
        return matched_df.filter("since <= departure").select("dst", "arrival")
