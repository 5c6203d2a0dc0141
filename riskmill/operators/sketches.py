"""Approximate aggregates from fixed-size, mergeable sketches. Each takes one scan and shuffles no input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.functions import day_number
from riskmill.operators.evaluation import labelled
from riskmill.operators.skew import limit_scan_partitions

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# Number of intermediate merge groups, so that no single task merges every partial sketch in the cluster.
_MERGE_GROUPS = 256


def estimate_distinct_accounts_by_day(staged: DataFrame) -> DataFrame:
    """Estimate distinct senders and receivers per day, and distinct senders over a trailing 7-day window.

    The 7-day estimate merges the daily HyperLogLog sketches, so transactions are aggregated only once.
    """

    def build_hll_sketch(account_col: str) -> Column:
        # Hash first so that empty account names are counted; the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(account_col), F.xxhash64(account_col)), _HLL_BITS
        )

    daily_sketches = (
        limit_scan_partitions(staged.dropna(subset=["step_hour"]))
        .groupBy(day_number("step_hour").alias("day"))
        .agg(
            F.count("*").alias("txns"),
            build_hll_sketch("origin_account").alias("sender_sketch"),
            F.hll_sketch_estimate(build_hll_sketch("dest_account")).alias("receivers"),
        )
        .withColumn("senders", F.hll_sketch_estimate("sender_sketch"))
    )
    is_window_end = F.expr("day = day_number")
    return (
        daily_sketches.withColumn(
            "day_number", F.expr("explode(sequence(day, day + 6))")
        )
        .groupBy("day_number")
        .agg(
            *[
                F.max(F.when(is_window_end, F.col(name))).alias(name)
                for name in ("txns", "senders", "receivers")
            ],
            F.hll_sketch_estimate(F.hll_union_agg("sender_sketch")).alias("senders_7d"),
        )
        .dropna(subset=["txns"])
    )


def estimate_amount_quantiles(
    features: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate amount percentiles by type and label, each within ``rank_error`` of its true rank."""
    quantiles = F.percentile_approx(
        "amount",
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    return (
        limit_scan_partitions(labelled(features).dropna(subset=["amount"]))
        .groupBy("transaction_type", "is_fraud")
        .agg(
            F.count("*").alias("txns"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("amounts"),
        )
        .selectExpr("*", "explode(amounts) AS (percentile, amount)")
        .selectExpr(
            "transaction_type",
            "is_fraud",
            "bigint(percentile) AS percentile",
            "txns",
            "amount",
        )
    )


def find_heavy_hitter_accounts(
    staged: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return senders and receivers with at least ``min_share`` of all transactions, with estimated counts.

    The frequent-items sketch is sized to keep its error under 25% of ``min_share``, and the cutoff is
    75% of it. There are no false negatives, and no account below half of ``min_share`` is returned.
    """
    max_items_tracked = round(20 / min_share)
    cutoff = 0.75 * min_share
    account_cols = [
        F.col("origin_account").alias("sender"),
        F.col("dest_account").alias("receiver"),
    ]
    partial_sketches = (
        limit_scan_partitions(staged)
        .unpivot([], account_cols, "side", "account")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("side", "merge_group")
        .agg(
            F.count("*").alias("payments"),
            F.expr(f"approx_top_k_accumulate(account, {max_items_tracked}) AS sketch"),
        )
    )
    # At most 1 / cutoff accounts can reach the cutoff, so this k includes all of them.
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {int(1 / cutoff) + 1})"
    )
    return (
        partial_sketches.groupBy("side")
        .agg(F.sum("payments").alias("payments"), top_k.alias("busiest"))
        .selectExpr("side", "payments", "inline(busiest) AS (account, txns)")
        .filter(F.isnotnull("account") & (F.col("txns") >= F.col("payments") * cutoff))
        .drop("payments")
    )
