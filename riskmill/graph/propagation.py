"""Propagate risk along transfers from known fraud recipients using personalised PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.functions import to_cents
from riskmill.graph.links import Adjacency, hubs, build_transfer_edges
from riskmill.operators.skew import skew_join
from riskmill.sinks.scratch import ScratchSpace


def propagate_risk(
    staged_df: DataFrame, passes: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each account's share of the total risk after a fixed number of iterations.

    Fraud recipients are the source nodes and start with equal shares. In each iteration, an account sends
    a ``damping`` fraction of its risk along its outgoing edges, weighted by amount. The remaining risk
    teleports back to the sources. Only accounts with non-zero risk take part in an iteration.
    """
    scratch = ScratchSpace(staged_df.sparkSession, "risk-propagation")
    by_edge = build_transfer_edges(staged_df).filter("amount > 0").groupBy("src", "dst")
    edges = scratch.save(
        by_edge.agg(
            F.sum(to_cents("amount")).alias("cents"),
            F.expr("any(is_fraud <=> 1) AS fraud"),
        )
    )
    endpoints_df = edges.rows.selectExpr(
        "stack(2, src, cents, false, dst, NULL, fraud) AS (node, sent, is_source)"
    )
    accounts = scratch.save(
        endpoints_df.groupBy("node").agg(
            F.sum("sent").alias("sent"), F.bool_or("is_source").alias("is_source")
        ),
        sources=F.count_if("is_source"),
    )
    sent_totals_df = accounts.rows.selectExpr("node AS src", "sent")
    joined_df = skew_join(
        edges.rows, sent_totals_df, ["src"], busy=hubs(edges.rows, "src", edges.count)
    )
    weighted_edges = scratch.advance(
        edges, joined_df.selectExpr("src", "dst", "cents / sent AS share")
    )

    def distribute_to_sources(risk: float) -> DataFrame:
        risk_per_source = risk / max(accounts.totals["sources"], 1)
        return accounts.rows.filter("is_source").select(
            "node", F.lit(risk_per_source).alias("risk")
        )

    risk_df = distribute_to_sources(1.0)
    received = None
    with Adjacency(weighted_edges) as adjacency:
        for _ in range(passes):
            by_recipient = adjacency.send(risk_df).groupBy(F.col("dst").alias("node"))
            incoming_df = by_recipient.agg(
                (F.expr("sum(risk * share)") * damping).alias("risk")
            )
            received = scratch.advance(
                received, incoming_df, handed_on=F.expr("coalesce(sum(risk), 0)")
            )
            risk_df = received.rows.unionByName(
                distribute_to_sources(1 - received.totals["handed_on"])
            )

    return (
        accounts.rows.unionByName(risk_df, allowMissingColumns=True)
        .groupBy(F.col("node").alias("account"))
        .agg(
            F.bool_or("is_source").alias("is_source"),
            F.expr("coalesce(sum(risk), 0) AS risk"),
        )
    )
