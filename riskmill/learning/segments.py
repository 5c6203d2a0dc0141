"""Segment senders by payment frequency, amount and type.

Runs k-means initialised from the four segments analysts currently use: one-off or repeat senders,
mostly in or out of scope. No iteration increases within-cluster variance, so the result is reproducible
and never worse than that baseline. Spark ML's k-means does not accept initial centroids.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.domain import FRAUD_TYPES
from riskmill.functions import money_sum
from riskmill.sinks.scratch import ScratchSpace

# Clustering features, before standardisation to zero mean and unit variance.
_FEATURE_EXPRS = {
    "frequency": "ln(txns)",
    "size": "ln(mean_amount)",
    "scope": "in_scope_share",
}
_INITIAL_SEGMENT_SQL = "2 * int(txns > 1) + int(in_scope_share >= 0.5)"
# Clustering has converged once at most this fraction of senders would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class _Segment:
    senders: int
    moved: int
    centre: tuple[float, ...]
    variance: tuple[float, ...]


def sender_behaviour(staged_df: DataFrame) -> DataFrame:
    """Aggregate positive-amount payments per sender: count, mean amount and fraction in scope for scoring."""
    txn_count = F.count("*")
    return (
        staged_df.filter("origin_account IS NOT NULL AND amount > 0")
        .groupBy("origin_account")
        .agg(
            txn_count.alias("txns"),
            (money_sum("amount") / txn_count).alias("mean_amount"),
            (
                F.count_if(F.col("transaction_type").isin(*FRAUD_TYPES)) / txn_count
            ).alias("in_scope_share"),
        )
    )


def learn_account_segments(staged_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return sender behaviour with a zero-based ``segment``. Each iteration scans once, collecting one row per segment."""
    if num_segments < 4:
        raise ValueError("the four usual groups can be refined but not merged")
    moments = {
        name: F.expr(
            f"array(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
        )
        for name, expr in _FEATURE_EXPRS.items()
    }
    senders = ScratchSpace(staged_df.sparkSession, "segments").save(
        sender_behaviour(staged_df), **moments
    )
    scaled_df = senders.rows.withColumns(
        {
            name: _standardize(expr, *senders.totals[name])
            for name, expr in _FEATURE_EXPRS.items()
        }
    )

    segment = F.expr(_INITIAL_SEGMENT_SQL)
    stats = _summarise_segments(scaled_df, segment, segment)
    while stats:
        centroids = _compute_centroids(stats, split=len(stats) < num_segments)
        new_segment = _nearest_centroid(centroids)
        new_stats = _summarise_segments(scaled_df, new_segment, segment)
        if (
            len(centroids) == len(stats)
            and sum(summary.moved for summary in new_stats.values())
            <= _CONVERGENCE_TOLERANCE * senders.count
        ):
            break
        segment, stats = new_segment, new_stats
    return scaled_df.select(
        *senders.rows.columns, segment.cast("long").alias("segment")
    )


def _standardize(expr: str, mean: float, stddev: float) -> Column:
    return (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)


def _summarise_segments(
    scaled_df: DataFrame, segment: Column, previous_segment: Column
) -> dict[int, _Segment]:
    stats_df = (
        scaled_df.withColumns({"segment": segment, "before": previous_segment})
        .groupBy("segment")
        .agg(
            F.count("*"),
            F.expr("count_if(segment != before)"),
            F.array(*map(F.avg, _FEATURE_EXPRS)),
            F.array(*map(F.var_pop, _FEATURE_EXPRS)),
        )
    )
    return {
        row[0]: _Segment(row[1], row[2], tuple(row[3]), tuple(row[4]))
        for row in stats_df.collect()
    }


def _compute_centroids(
    stats: dict[int, _Segment], split: bool
) -> dict[int, Sequence[float]]:
    """Return the centroids. With ``split``, bisect the most dispersed segment along its highest-variance feature."""
    centroids: dict[int, Sequence[float]] = {
        segment_id: segment.centre for segment_id, segment in stats.items()
    }
    segment_id, most_dispersed = max(
        sorted(stats.items()), key=lambda item: item[1].senders * max(item[1].variance)
    )
    stddev = max(most_dispersed.variance) ** 0.5
    if split and stddev > 1e-9:
        axis = most_dispersed.variance.index(max(most_dispersed.variance))
        unused_id = min(set(range(len(stats) + 1)) - set(stats))
        for child_id, shift in ((segment_id, -stddev / 2), (unused_id, stddev / 2)):
            centroids[child_id] = [
                value + shift * (index == axis)
                for index, value in enumerate(most_dispersed.centre)
            ]
    return centroids


def _nearest_centroid(centroids: dict[int, Sequence[float]]) -> Column:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"({name} - {value!r}D) * ({name} - {value!r}D)"
            for name, value in zip(_FEATURE_EXPRS, centroid)
        )

    candidates = ", ".join(
        f"struct({squared_distance_sql(centroid)} AS distance, {n} AS segment)"
        for n, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({candidates})).segment")
