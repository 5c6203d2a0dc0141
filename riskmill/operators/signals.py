"""Exact rank statistics for fraud signals: precision-recall curves, ROC AUC and medians.

Each counts transactions per distinct value, then computes running totals over range buckets, so
no group is ever sorted or held in a single task. The buckets and their subtotals use the same counts,
which lets Spark compute them from one scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.functions import ratio
from riskmill.functions.money import HALF_CENT
from riskmill.operators.evaluation import labelled
from riskmill.operators.grids import pad_key_combinations
from riskmill.operators.ordering import with_running_totals
from riskmill.operators.scoring import BALANCE_ERROR_COLUMNS


def compute_amount_cutoff_curve(features: DataFrame) -> DataFrame:
    """Compute precision and recall of flagging ``amount >= cutoff``, using each distinct amount as a cutoff."""
    valid_df = labelled(features).dropna(subset=["amount"])
    amount_counts = valid_df.groupBy(F.col("amount").alias("cutoff")).agg(
        *_label_counts()
    )
    running_cols = {"tp": "frauds", "fp": "legitimate"}
    curve = with_running_totals(
        amount_counts,
        [],
        ["cutoff"],
        running_cols,
        overall={"all_frauds": "frauds"},
        descending=True,
    )
    precision = ratio("tp", F.expr("tp + fp"))
    recall = ratio("tp", "all_frauds")
    return curve.select(
        "cutoff", "tp", "fp", precision.alias("precision"), recall.alias("recall")
    )


def compute_roc_auc(scored: DataFrame, signals: dict[str, Column]) -> DataFrame:
    """Compute each signal's ROC AUC: the probability that it ranks a fraud above a legitimate transaction.

    Ties count as half. Pairs are counted from ranks (Mann-Whitney U) and never materialised.
    """
    value_counts = (
        labelled(scored)
        .select("is_fraud", _stack_columns(signals).alias("signal", "value"))
        .dropna(subset=["value"])
        .groupBy("signal", "value")
        .agg(*_label_counts())
    )
    ranked = with_running_totals(
        value_counts,
        ["signal"],
        ["value"],
        {"legitimate_up_to": "legitimate"},
        {"in_all": "frauds"},
    )
    # Use doubles: the pair count overflows 64 bits long before the row count does.
    u_statistic = F.expr("sum(frauds * (legitimate_up_to - legitimate / 2))")
    return (
        pad_key_combinations(ranked, signal=list(signals))
        .groupBy("signal")
        .agg(
            F.expr("coalesce(max(in_all), 0) AS frauds"),
            F.expr("coalesce(sum(legitimate), 0) AS legitimate"),
            ratio(u_statistic, F.expr("double(max(in_all)) * sum(legitimate)")).alias(
                "auc"
            ),
        )
    )


def rank_signals(scored: DataFrame) -> DataFrame:
    """Rank the risk score, amount and absolute balance errors by descending ROC AUC."""
    abs_errors = {name: F.round(F.abs(name), 2) for name in BALANCE_ERROR_COLUMNS}
    signals = {
        "risk_score": F.col("risk_score"),
        "amount": F.col("amount"),
        **abs_errors,
    }
    return compute_roc_auc(scored, signals).orderBy(F.desc("auc"), "signal")


def summarize_balance_errors_by_label(features: DataFrame) -> DataFrame:
    """Compute the count, mean and median of absolute balance errors by type, label and account side."""
    group_cols = ["transaction_type", "is_fraud", "side"]
    errors_by_side = {
        side: F.abs(error)
        for side, error in zip(("origin", "dest"), BALANCE_ERROR_COLUMNS)
    }
    gap_counts = (
        labelled(features)
        .select(
            "transaction_type",
            "is_fraud",
            _stack_columns(errors_by_side).alias("side", "error"),
        )
        .withColumns(
            {
                "unknown": F.isnull("error"),
                "gap": F.when(F.col("error") >= HALF_CENT, F.col("error")),
            }
        )
        .groupBy(*group_cols, "unknown", "gap")
        .agg(F.count("*").alias("txns"))
        .selectExpr(
            *group_cols,
            "gap",
            "txns",
            "if(unknown, txns, 0) AS missing",
            "nvl2(gap, txns, 0) AS unreconciled",
        )
    )
    ranked = with_running_totals(
        gap_counts,
        group_cols,
        ["gap"],
        {"up_to": "unreconciled"},
        overall={"in_all": "unreconciled"},
    )
    # Match the gaps whose rank range includes the midpoint: the median itself, or the two values to average.
    spans_median = F.expr("in_all BETWEEN 2 * (up_to - unreconciled) AND 2 * up_to")
    return ranked.groupBy(*group_cols).agg(
        *[
            F.sum(count_col).alias(count_col)
            for count_col in ("txns", "missing", "unreconciled")
        ],
        ratio(F.expr("sum(gap * unreconciled)"), F.sum("unreconciled")).alias(
            "mean_gap"
        ),
        F.avg(F.when(spans_median, F.col("gap"))).alias("median_gap"),
    )


def _stack_columns(columns: dict[str, Column]) -> Column:
    """Stack columns into (name, value) rows. With ``unpivot``, Spark would not reuse the scan across branches."""
    stack_args = [
        arg
        for name, column in columns.items()
        for arg in (F.lit(name), column.cast("double"))
    ]
    return F.stack(F.lit(len(columns)), *stack_args)


def _label_counts() -> list[Column]:
    return [
        F.expr("count_if(is_fraud = 1) AS frauds"),
        F.expr("count_if(is_fraud = 0) AS legitimate"),
    ]
