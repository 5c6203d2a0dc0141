"""Tests for the streaming jobs, with restarts between input deliveries."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskmill import streaming
from riskmill.operators import parsing, scoring
from riskmill.sinks.table import Load
from riskmill.sources.deliveries import stream_lines
from riskmill.sources.feed import stream_feed, stream_reviews
from riskmill.sources.schemas import LABEL_REVIEWS, TRANSACTION_FEED
from riskmill.streaming.job import STATE_STORE_CONF
from tests.support import (
    SUSPICIOUS_OVERRIDES,
    bag,
    make_feed_df,
    make_message,
    review,
    rows,
    write_parquet,
)


class StreamingHarness:
    """Provide a feed input directory and an output path for a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "feed"
        self.inbox.mkdir()
        self.target = str(base_dir / "target")

    def deliver(self, *messages):
        write_parquet(
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
            messages,
            TRANSACTION_FEED,
        )

    def catch_up(self, job, *messages):
        """Write any messages to the feed, run the job to completion, and return its sorted output rows."""
        if messages:
            self.deliver(*messages)
        expected_dtypes = job.read().dtypes
        feed_df = stream_feed(self.spark, str(self.inbox), files_per_batch=1)
        self.last_run = job.start(feed_df)
        self.last_run.awaitTermination()
        assert job.read().dtypes == expected_dtypes
        return sorted(rows(job.read()))


@pytest.fixture
def queue(spark, tmp_path):
    """Yield a harness with two shuffle partitions: each keeps its own state, and two cover as much as eight."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield StreamingHarness(spark, tmp_path)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def wide_session(spark):
    """Return a session with 13 shuffle partitions and no AQE coalescing, as in stateful micro-batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    return session


def store_batch_and_count_tasks(job, messages, batch_id):
    """Store the messages as one batch of three partitions, and return the number of tasks in each stage."""
    batch_df = (
        job.transform(make_feed_df(job.spark, messages))
        .repartition(3)
        .localCheckpoint()
    )
    context = job.spark.sparkContext
    job_group = f"{job.target}/{batch_id}"
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job.store(batch_df, Load("stream", batch_id))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stages = [
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    ]
    return [tracker.getStageInfo(stage).numTasks for stage in sorted(stages)]


def test_each_suspicious_message_raises_one_alert(spark, queue, boundary):
    senders = streaming.store_sender_records(
        scoring.score_payments(boundary), f"{queue.target}/senders"
    )
    job = streaming.ScoreAlerts(spark, queue.target, senders)
    message = make_message(1, **SUSPICIOUS_OVERRIDES)
    queue.catch_up(job, message, message, make_message(2))
    assert queue.catch_up(
        job,
        message,
        make_message(
            3, 900, step=None, nameOrig=None, amount=2e5, **SUSPICIOUS_OVERRIDES
        ),
    ) == [
        (1, 744, "C1", 100.0, 2, "review", 2, 1),
        (3, None, None, 2e5, 3, "auto_action", 0, 0),
    ]
    assert all(spark.conf.get(setting, None) is None for setting in STATE_STORE_CONF)


@pytest.mark.parametrize(
    "after_storing", [False, True], ids=["between two tables", "after both tables"]
)
def test_retry_of_partially_failed_batch_is_idempotent(spark, queue, after_storing):
    failing_job = streaming.HourlyActivity(spark, queue.target)
    original_merge = failing_job.table.merge

    def merge_and_fail(updates_df, load):
        if after_storing:
            original_merge(updates_df, load)
        raise InterruptedError("power cut")

    failing_job.table.merge = merge_and_fail
    messages = [
        make_message(1, 768, step=744, isFraud=1),
        make_message(2, 769, step=744),
        make_message(3, step=None),
    ]
    with pytest.raises(Exception, match="power cut"):
        queue.catch_up(failing_job, *messages)

    job = streaming.HourlyActivity(spark, queue.target)
    hourly_totals = queue.catch_up(
        job, *messages, make_message(4, **SUSPICIOUS_OVERRIDES), make_message(5, step=1)
    )
    assert hourly_totals == [(1, 0, 0, 0, 1), (744, 2, 1, 1, 1)]
    assert sorted(rows(job.late.read(), "message_id")) == [(2,), (5,)]


def test_first_delivery_is_counted_regardless_of_lateness(spark, queue):
    job = streaming.HourlyActivity(spark, queue.target)
    queue.catch_up(job, make_message(1, 744), make_message(2, 800))
    hourly_totals = queue.catch_up(
        job,
        make_message(1, 744),
        make_message(2, 800),
        make_message(3, 745),
        make_message(4, 800, step=5),
    )
    assert hourly_totals == [
        (5, 0, 0, 0, 1),
        (744, 1, 0, 0, 0),
        (745, 1, 0, 0, 0),
        (800, 1, 0, 0, 0),
    ]


def test_hourly_totals_are_aggregated_in_parallel_and_written_by_one_task(
    wide_session, tmp_path
):
    job = streaming.HourlyActivity(wide_session, str(tmp_path))
    for batch_id in range(2):
        messages = [make_message(120 * batch_id + n, 744 + n % 40) for n in range(120)]
        assert store_batch_and_count_tasks(job, messages, batch_id)[-2:] == [13, 1]
    assert sorted(rows(job.read())) == [(hour, 6, 0, 0, 0) for hour in range(744, 784)]
    assert len(job.read().inputFiles()) == 1


def test_job_respects_configured_state_store_and_defaults_to_one_partition_per_core(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.set(provider_key, session.conf.get(provider_key))
    harness = StreamingHarness(session, tmp_path)
    harness.catch_up(streaming.HourlyActivity(session, harness.target), make_message(1))
    (state_operator,) = harness.last_run.recentProgress[0].stateOperators
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert not any("rocksdb" in metric for metric in state_operator.customMetrics)
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_structuring_case_opens_on_second_transfer_and_updates_incrementally(
    spark, queue
):
    job = streaming.StructuringCases(spark, queue.target)
    transfer = make_message(1, amount=9000, step=None)
    assert (
        queue.catch_up(job, transfer, transfer, make_message(2, amount=10000.01)) == []
    )
    assert queue.catch_up(job, transfer, make_message(3, 800, amount=10000)) == [
        ("C1", 2, 19000.0, 800, 800)
    ]
    assert queue.catch_up(job, make_message(4, 900, step=2, amount=9500.5)) == [
        ("C1", 3, 28500.5, 2, 800)
    ]


def test_velocity_windows_include_very_late_payments(spark, queue):
    job = streaming.VelocityWindows(spark, queue.target)
    queue.deliver(make_message(1, step=0, amount=None), make_message(2, 950))
    assert queue.catch_up(
        job, make_message(1, step=0, amount=None), make_message(3, 960, step=12)
    ) == [
        ("C1", -11, 2, 100.0, 100.0),
        ("C1", -5, 2, 100.0, 100.0),
    ]
    assert sorted(rows(job.panes.read(), "step_hour", "txns")) == [
        (-5, 1),
        (7, 1),
        (949, 1),
    ]
    assert [
        state.operatorName for state in queue.last_run.recentProgress[0].stateOperators
    ] == ["dedupe"]


def test_transfer_cash_out_join_distributes_hot_key_across_tasks(spark, tmp_path):
    transfers = [make_message(n) for n in range(60)]
    cash_outs = [
        make_message(n, type="CASH_OUT", nameOrig="C2") for n in range(60, 120)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pairs_df = streaming.TransferCashOuts(session, str(tmp_path)).transform(
        make_feed_df(session, transfers + cash_outs)
    )
    actual = rows(pairs_df, "transfer_id", "cash_out_id", F.spark_partition_id())
    assert sorted(pair[:2] for pair in actual) == list(
        product(range(60), range(60, 120))
    )
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 2
    )


def test_transfer_and_cash_out_match_in_either_arrival_order(spark, queue):
    def make_cash_out(message_id, step, **overrides):
        return make_message(
            message_id, step=step, type="CASH_OUT", nameOrig="C2", **overrides
        )

    job = streaming.TransferCashOuts(spark, queue.target)
    assert (
        queue.catch_up(
            job,
            make_cash_out(1, 124),
            make_cash_out(2, 125),
            make_cash_out(3, 99),
            make_cash_out(4, 100, amount=99),
        )
        == []
    )
    queue.deliver(make_message(10, step=100))
    pairs = queue.catch_up(
        job, make_message(10, step=100), make_cash_out(1, 124), make_cash_out(5, 100)
    )
    assert pairs == [(10, 1, "C2", 100.0, 24), (10, 5, "C2", 100.0, 0)]


def test_redeliveries_count_as_deliveries_but_not_as_defects(spark, queue):
    job = streaming.QualityMonitor(spark, queue.target)
    invalid = make_message(1, amount=None, type="REFUND")
    queue.catch_up(
        job,
        invalid,
        make_message(2, 745, type=None, nameOrig=None, isFraud=2),
        make_message(3, 745, isFraud=None),
    )
    assert queue.catch_up(job, invalid, invalid) == [
        (744, 3, 1, 1, 0, 0, 1, 0, 1),
        (745, 2, 2, 0, 1, 1, 0, 1, 1),
    ]


def test_defects_are_aggregated_in_parallel_and_written_by_one_task(
    wide_session, tmp_path
):
    job = streaming.QualityMonitor(wide_session, str(tmp_path))
    for batch_id in range(2):
        messages = [
            make_message(40 * batch_id + n, 744 + n, amount=None) for n in range(40)
        ]
        assert store_batch_and_count_tasks(job, messages * 3, batch_id)[-2:] == [13, 1]
    assert sorted(rows(job.read())) == [
        (hour, 6, 2, 2, 0, 0, 0, 0, 2) for hour in range(744, 784)
    ]
    assert len(job.read().inputFiles()) == 1


@pytest.mark.parametrize(
    "monitor, counts",
    [
        (streaming.QualityMonitor, (3, 3, 0, 0, 0, 0, 0, 0)),
        (streaming.HourlyActivity, (3, 0, 0, 0)),
    ],
    ids=["quality", "activity"],
)
def test_first_batch_aggregation_avoids_one_task_per_shuffle_partition(
    spark, tmp_path, monkeypatch, monitor, counts
):
    # A batch small enough for a single writer is aggregated without a shuffle.
    monkeypatch.setattr("riskmill.streaming.job._ROWS_PER_WRITER", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    harness = StreamingHarness(session, tmp_path)
    hourly_totals = harness.catch_up(
        monitor(session, harness.target),
        *[make_message(n, 744 + n % 40) for n in range(120)],
    )
    assert hourly_totals == [(hour, *counts) for hour in range(744, 784)]

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(harness.last_run.runId)
    )
    stages = {stage for job_info in job_infos for stage in job_info.stageIds}
    *other_task_counts, stateful_task_count = sorted(
        tracker.getStageInfo(stage).numCompletedTasks for stage in stages
    )
    assert stateful_task_count >= 13
    assert max(other_task_counts) <= 3


def test_reviews_and_alerts_match_in_either_arrival_order(spark, queue, tmp_path):
    job = streaming.ReviewOutcomes(spark, queue.target)

    def deliver_and_run(filename, messages, reviews):
        queue.deliver(*messages)
        write_parquet(tmp_path / "reviews" / filename, reviews, LABEL_REVIEWS)
        reviews_df = stream_reviews(spark, str(tmp_path / "reviews"))
        job.start(stream_feed(spark, str(queue.inbox)), reviews_df).awaitTermination()
        return sorted(rows(job.read()))

    message_1, message_2, message_3 = (
        make_message(message_id, **SUSPICIOUS_OVERRIDES) for message_id in (1, 2, 3)
    )
    early_reviews = [
        review(1, 2, 792, None),
        review(2, 3, 793, 1),
        review(3, 3, 743, 1),
        review(4, 3, None, 1),
    ]
    assert deliver_and_run("a.parquet", [message_1], early_reviews) == [
        (1, 744, 2, 0, None, True)
    ]
    assert deliver_and_run(
        "b.parquet",
        [message_1, message_2, message_3],
        [review(5, 1, 750, 0), review(6, 1, 744, 1)],
    ) == [
        (1, 744, 2, 2, 0, False),
        (2, 744, 2, 1, 48, False),
        (3, 744, 2, 0, None, True),
    ]
    hot_key_reviews = [review(review_id, 3, 745, 1) for review_id in range(10, 510)]
    assert deliver_and_run("c.parquet", [message_3] * 500, hot_key_reviews)[-1] == (
        3,
        744,
        2,
        500,
        1,
        False,
    )


def test_files_are_ingested_exactly_once_across_restarts(spark, queue):
    line = "1,TRANSFER,5,C1,5,0,C2,0,5,0,0"
    job = streaming.FileLanding(spark, queue.target)
    # The truncated line is synthetic test data.
    (queue.inbox / "a.csv").write_text(
        "\n".join([parsing.HEADER, line, line, "1,TRANS"])
    )
    query = job.start(stream_lines(spark, str(queue.inbox)), interval="1 second")
    query.processAllAvailable()
    query.stop()
    (queue.inbox / "b.csv").write_text(
        "\n".join(["  ", line.replace("TRANSFER", "DEBIT")])
    )
    job.start(stream_lines(spark, str(queue.inbox))).awaitTermination()

    assert sorted(rows(job.read())) == [
        ("a.csv", 4, 1, 1, 2, 2),
        ("b.csv", 2, 1, 0, 1, 0),
    ]
    assert bag(job.zone.raw.read(), "type") == {("TRANSFER",): 2, ("DEBIT",): 1}
    assert rows(job.zone.quarantine.read()) == [("a.csv", "1,TRANS")]
