"""Incremental loads of the transaction feed and label reviews into stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.operators.grids import create_report_df
from riskmill.operators.star import hourly_counts
from riskmill.plans import incremental
from riskmill.plans.build import Star, Warehouse
from riskmill.plans.labels import LabelStore
from riskmill.queries.inputs import DAY_NUMBER_EXPR, WITH_LAYERS
from riskmill.queries.models import ACCOUNT_COLUMNS, FACT_COLUMNS
from riskmill.queries.quality import INVALID_ROW_PREDICATE
from riskmill.sinks.scratch import ScratchSpace, make_scratch_path
from riskmill.sources.dataset import label_reviews, raw_transactions, transaction_feed

_SCORED_UNION = "(SELECT * FROM scored UNION ALL BY NAME SELECT * FROM feed_scored)"
_STAR_COUNT_COLUMNS = (
    "quarantined",
    "staged_rows",
    "time_rows",
    "type_rows",
    "fact_rows",
    "account_rows",
    "joined_rows",
)


def append_feed_to_fact(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Write the fact table, then append each feed message exactly once, in batches by arrival hour."""
    fact_table = incremental.store_fact(
        raw_transactions(spark, data_dir), make_scratch_path(spark, "fct_transactions")
    )
    feed_df = transaction_feed(spark, data_dir)
    for cutoff_hour in incremental.compute_load_boundaries(
        feed_df, "arrival_hour", num_loads
    ):
        incremental.append_feed(fact_table, feed_df, cutoff_hour)
    return fact_table.read()


APPEND_FEED_TO_FACT_SQL = f"{WITH_LAYERS} SELECT {FACT_COLUMNS} FROM {_SCORED_UNION}"


def load_feed_into_star(
    spark: SparkSession, data_dir: str, first_cutoff_hour: int = 840
) -> DataFrame:
    """Build the star schema with a quarantine, load the feed in two validated batches, and count rows after each."""
    raw_df = raw_transactions(spark, data_dir)
    feed_df = transaction_feed(spark, data_dir)
    warehouse = Warehouse(spark, make_scratch_path(spark, "star"))
    scratch = ScratchSpace(spark, "hourly_counts")

    def collect_load_counts(load_number: int) -> tuple[int, ...]:
        quarantined_df = warehouse.quarantine.read(
            warehouse.published().quarantine.newest_write()
        )
        star = warehouse.open(raw_df)
        saved_counts = scratch.save(hourly_counts(star.stg_transactions))
        return load_number, *_count_rows(
            quarantined_df, star.with_counts(saved_counts.rows).publish()
        )

    warehouse.build_with_quarantine(raw_df)
    rows = [collect_load_counts(0)]
    last_hour = max(
        [
            first_cutoff_hour + 1,
            *incremental.compute_load_boundaries(feed_df, "arrival_hour", loads=1),
        ]
    )
    for cutoff_hour in (first_cutoff_hour, last_hour):
        warehouse.load_feed(feed_df, cutoff_hour)
        rows.append(collect_load_counts(len(rows)))
    return create_report_df(
        spark,
        rows,
        ", ".join(f"{name} long" for name in ("load_number", *_STAR_COUNT_COLUMNS)),
    )


def _count_rows(quarantined_df: DataFrame, star: Star) -> list[int]:
    """Return counts in ``_STAR_COUNT_COLUMNS`` order, reusing the type dimension's totals for the staged count."""
    count_dfs = [
        quarantined_df.selectExpr("count(*) AS quarantined"),
        star.dim_time.selectExpr("count(*) AS time_rows"),
        star.dim_transaction_types.selectExpr(
            "count(*) AS type_rows", "sum(total_transactions) AS staged_rows"
        ),
        _count_fact_and_accounts(star),
    ]
    rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    ).collect()
    return [sum(row[name] or 0 for row in rows) for name in _STAR_COUNT_COLUMNS]


def _count_fact_and_accounts(star: Star) -> DataFrame:
    """Count rows in the fact table, the account dimension and the fact joined to all dimensions, in one pass.

    Matching transactions to accounts with a union and groupBy instead of a join avoids a sort and mitigates key skew.
    """
    hours_df = star.dim_time.selectExpr("step_hour", "true AS has_hour")
    types_df = star.dim_transaction_types.selectExpr(
        "transaction_type", "true AS has_type"
    )
    transactions_df = (
        star.fct_transactions.join(hours_df, "step_hour", "left")
        .join(
            F.broadcast(types_df), "transaction_type", "left"
        )  # Safe to broadcast: at most five accepted types
        .selectExpr(
            "origin_account",
            "true AS in_fact",
            "has_hour AND has_type AND isnotnull(origin_account) AS joins",
        )
    )
    accounts_df = star.dim_accounts.selectExpr(
        "origin_account", "false AS in_fact", "false AS joins"
    )
    return (
        transactions_df.unionByName(accounts_df)
        .groupBy("origin_account")
        .agg(
            F.count_if("in_fact").alias("payments"),
            F.count_if(~F.col("in_fact")).alias("accounts"),
            F.count_if("joins").alias("joining"),
        )
        .agg(
            F.sum("payments").alias("fact_rows"),
            F.sum("accounts").alias("account_rows"),
            F.sum(F.col("joining") * F.col("accounts")).alias("joined_rows"),
        )
    )


LOAD_FEED_INTO_STAR_SQL = f"""{WITH_LAYERS},
arrived AS (
    SELECT *, {INVALID_ROW_PREDICATE} AS defective, transaction_type IN ('TRANSFER', 'CASH_OUT') AS in_scope,
           CASE WHEN message_id IS NULL THEN 0 WHEN arrival_hour <= 840 THEN 1 ELSE 2 END AS load
    FROM (SELECT * FROM staged UNION ALL BY NAME SELECT * FROM feed_staged))
SELECT load_number, (SELECT count(*) FROM arrived WHERE defective AND load = load_number) AS quarantined,
       count(load) AS staged_rows, count(DISTINCT [step_hour]) FILTER (load IS NOT NULL) AS time_rows,
       count(DISTINCT transaction_type) AS type_rows, count(*) FILTER (in_scope) AS fact_rows,
       count(DISTINCT origin_account) FILTER (in_scope) AS account_rows,
       count(step_hour) FILTER (in_scope) AS joined_rows
FROM range(3) AS loads(load_number) LEFT JOIN arrived ON load <= load_number AND NOT defective GROUP BY load_number"""


def upsert_dim_accounts(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Write the account dimension, then upsert the feed into it in batches by arrival hour.

    Each load is visible immediately, but the table is rewritten only when the loads are large relative to it.
    """
    raw_df = raw_transactions(spark, data_dir)
    feed_df = transaction_feed(spark, data_dir)
    accounts_table = incremental.store_accounts(
        raw_df, make_scratch_path(spark, "dim_accounts")
    )
    for cutoff_hour in incremental.compute_load_boundaries(
        feed_df, "arrival_hour", num_loads
    ):
        incremental.upsert_accounts(accounts_table, feed_df, cutoff_hour)
    return accounts_table.read()


UPSERT_DIM_ACCOUNTS_SQL = f"{WITH_LAYERS} SELECT {ACCOUNT_COLUMNS} FROM {_SCORED_UNION} GROUP BY origin_account"


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily summary, then recompute only the days with new transactions in the feed."""
    raw_df = raw_transactions(spark, data_dir)
    summary = incremental.DailySummary(spark, make_scratch_path(spark, "daily_summary"))
    summary.build(raw_df)
    summary.backfill(raw_df, transaction_feed(spark, data_dir))
    return summary.table.read()


BACKFILL_LATE_DAYS_SQL = f"""{WITH_LAYERS}
SELECT day_number, transaction_type, count(*) AS txns, count(message_id) AS added_txns,
       count(*) FILTER (is_suspicious) AS flagged, count(*) FILTER (is_fraud = 1) AS frauds,
       count(DISTINCT origin_account) AS senders,
       day_number IN (SELECT {DAY_NUMBER_EXPR} FROM feed_scored WHERE step_hour IS NOT NULL) AS restated
FROM (SELECT *, {DAY_NUMBER_EXPR} AS day_number FROM {_SCORED_UNION} WHERE step_hour IS NOT NULL) GROUP BY day_number, transaction_type"""


def merge_label_reviews(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Write the scored messages, then merge analyst verdicts in batches by review hour.

    Reviews with a null ``review_hour`` are included in the first batch.
    """
    store = LabelStore(spark, make_scratch_path(spark, "labels"))
    store.store_messages(transaction_feed(spark, data_dir))
    pending_df = label_reviews(spark, data_dir)
    for cutoff_hour in incremental.compute_load_boundaries(
        pending_df, "review_hour", num_loads
    ) or [0]:
        is_after_cutoff = F.coalesce(F.col("review_hour") > cutoff_hour, F.lit(False))
        store.merge_reviews(
            pending_df.filter(~is_after_cutoff), f"reviews through hour {cutoff_hour}"
        )
        pending_df = pending_df.filter(is_after_cutoff)
    return store.read()


MERGE_LABEL_REVIEWS_SQL = f"""{WITH_LAYERS},
deciding AS (SELECT DISTINCT ON (message_id) * FROM label_reviews WHERE verdict IN (0, 1)
             ORDER BY message_id, review_hour DESC NULLS LAST, review_id DESC)
SELECT m.message_id, risk_score, m.is_fraud AS original_label, coalesce(verdict, m.is_fraud) AS is_fraud, review_id,
       (SELECT count(*) FROM label_reviews r WHERE r.message_id = m.message_id) AS reviews
FROM feed_scored m LEFT JOIN deciding USING (message_id)"""
