"""Confidence intervals for the screen's precision and recall, using a cluster bootstrap over senders.

A sender's payments are correlated, so whole senders are resampled. Senders with the same counts are
interchangeable, so billions of them aggregate to a few thousand count profiles. A resample only has
to determine how often each profile is drawn, so its cost does not depend on the number of payments.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.functions import ratio
from riskmill.operators.evaluation import THRESHOLDS, labelled
from riskmill.sinks.scratch import ScratchSpace

# The profiles are resampled in this many independent blocks. Small blocks share a task.
_NUM_BLOCKS = 16
_PROFILES_PER_TASK = 100


def bootstrap_confidence_intervals(
    scored: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    level: float = 0.95,
    num_resamples: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Compute precision and recall at each threshold, with percentile bootstrap intervals at confidence ``level``."""
    conditions = {"frauds": "is_fraud = 1"}
    metrics = {}
    for index, threshold in enumerate(thresholds):
        conditions[f"flagged_{index}"] = f"risk_score >= {threshold:d}"
        conditions[f"caught_{index}"] = f"risk_score >= {threshold:d} AND is_fraud = 1"
        metrics[threshold, "precision"] = ratio(f"caught_{index}", f"flagged_{index}")
        metrics[threshold, "recall"] = ratio(f"caught_{index}", "frauds")

    by_sender = labelled(scored).groupBy("origin_account")
    profiles = (
        by_sender.agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ]
        )
        .groupBy(*conditions)
        .agg(F.count("*").alias("senders"))
        .withColumn("block", F.pmod(F.xxhash64(*conditions), F.lit(_NUM_BLOCKS)))
    )
    sizes = F.array(
        *[
            F.expr(f"coalesce(sum(if(block = {block}, senders, 0)), 0)")
            for block in range(_NUM_BLOCKS)
        ]
    )
    materialized = ScratchSpace(scored.sparkSession, "sender-profiles").save(
        profiles, block_sizes=sizes
    )

    resample_block = _make_block_resampler(
        list(conditions), list(materialized.totals["block_sizes"]), num_resamples, seed
    )
    totals = (
        materialized.rows.repartition(
            min(_NUM_BLOCKS, 1 + materialized.count // _PROFILES_PER_TASK), "block"
        )
        .groupBy("block")
        .applyInPandas(
            resample_block,
            ", ".join(f"{name} long" for name in ("resample", *conditions)),
        )
        .groupBy("resample")
        .agg(*[F.sum(name).alias(name) for name in conditions])
    )
    intervals = [
        _interval_struct(threshold, metric, value, level)
        for (threshold, metric), value in metrics.items()
    ]
    return totals.agg(F.inline(F.array(*intervals)))


def _make_block_resampler(
    count_cols: list[str], block_sizes: list[int], num_resamples: int, seed: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the ``applyInPandas`` function that computes a block's totals per resample. Resample 0 is the observed data.

    Every task derives the same allocation of draws to blocks from the seed, then distributes its
    block's draws among its profiles. The two steps are exactly equivalent to sampling with replacement.
    """

    def resample_block(profiles: pd.DataFrame) -> pd.DataFrame:
        profiles = profiles.sort_values(count_cols)
        block = int(profiles["block"].iloc[0])
        senders = profiles["senders"].to_numpy()
        counts = profiles[count_cols].to_numpy()
        total_senders = sum(block_sizes)
        draws = np.random.default_rng(seed).multinomial(
            total_senders, np.array(block_sizes) / total_senders, num_resamples
        )
        rng = np.random.default_rng([seed, block + 1])
        batches = np.array_split(draws[:, block], max(1, num_resamples // 500))
        totals = [
            rng.multinomial(batch, senders / senders.sum()) @ counts
            for batch in batches
        ]
        return pd.DataFrame(
            np.vstack([senders @ counts, *totals]), columns=count_cols
        ).reset_index(names="resample")

    return resample_block


def _interval_struct(
    threshold: int, metric: str, value: Column, level: float
) -> Column:
    is_observed = F.col("resample") == 0
    bounds = F.percentile(
        F.when(~is_observed, value), [(1 - level) / 2, (1 + level) / 2]
    )
    return F.struct(
        F.lit(threshold).cast("long").alias("threshold"),
        F.lit(metric).alias("metric"),
        F.max(F.when(is_observed, value)).alias("estimate"),
        bounds[0].alias("low"),
        bounds[1].alias("high"),
    )
