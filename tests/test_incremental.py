"""Test incremental feed and review loads for idempotency, failure recovery and order independence."""

from itertools import permutations

import pytest

from riskmill import Screen
from riskmill.plans import incremental
from riskmill.plans.labels import LabelStore
from riskmill.sinks.table import Table
from riskmill.sources.schemas import LABEL_REVIEWS
from tests.support import (
    SUSPICIOUS_OVERRIDES,
    bag,
    get_parquet_mtimes,
    make_feed_df,
    make_df,
    make_message,
    make_payment,
    make_raw_df,
    review,
    rows,
    stopping_before_publishing,
)


def test_append_feed_loads_messages_exactly_once_and_preserves_existing_files(
    spark, tmp_path
):
    fact_table = incremental.store_fact(
        make_raw_df(spark, [make_payment(step=744)] * 2), str(tmp_path)
    )
    initial_files = set(fact_table.read().inputFiles())
    first_batch = [
        make_message(1),
        make_message(1),
        make_message(2),
        make_message(3, type="DEBIT"),
    ]
    assert incremental.append_feed(fact_table, make_feed_df(spark, first_batch), 744)

    full_feed_df = make_feed_df(
        spark,
        [
            *first_batch,
            make_message(1),
            make_message(4, 800, step=5),
            make_message(5, 801),
        ],
    )
    with stopping_before_publishing(fact_table):
        incremental.append_feed(fact_table, full_feed_df, 800)
    assert bag(fact_table.read(), "step_hour") == {(744,): 4}
    assert [
        incremental.append_feed(fact_table, full_feed_df, hour)
        for hour in (800, 800, 744)
    ] == [True, False, False]
    assert bag(fact_table.read(), "step_hour") == {(744,): 4, (5,): 1}
    assert initial_files <= set(fact_table.read().inputFiles())


def test_append_feed_scores_with_stored_table_settings(spark, tmp_path):
    fact_table = incremental.store_fact(
        make_raw_df(spark, []), str(tmp_path), Screen(large_amount=50, threshold=1)
    )
    incremental.append_feed(fact_table, make_feed_df(spark, [make_message(1)]), 744)
    assert rows(fact_table.read(), "is_suspicious") == [(True,)]


def test_append_feed_raises_if_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        incremental.append_feed(
            Table(spark, str(tmp_path)), make_feed_df(spark, [make_message(1)]), 744
        )


def test_upsert_accounts_is_atomic_and_idempotent(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        [
            make_payment(amount=0.1),
            make_payment(nameOrig=None, amount=None, isFraud=None),
        ],
    )
    accounts_table = incremental.store_accounts(raw_df, str(tmp_path))
    initial_rows = bag(accounts_table.read())
    existing_account_message = make_message(1, amount=0.2, **SUSPICIOUS_OVERRIDES)
    messages = [
        existing_account_message,
        make_message(2, nameOrig=None, isFraud=None),
        make_message(3, nameOrig="M9"),
    ]
    feed_df = make_feed_df(spark, messages * 2)

    with stopping_before_publishing(accounts_table):
        incremental.upsert_accounts(accounts_table, feed_df, 744)
    assert bag(accounts_table.read()) == initial_rows
    assert [
        incremental.upsert_accounts(accounts_table, feed_df, 744) for _ in range(2)
    ] == [True, False]
    assert set(rows(accounts_table.read())) == {
        ("C1", "customer", 2, 0.3, 0, 1, 0.5),
        (None, "unknown", 2, 100.0, None, 0, 0.0),
        ("M9", "merchant", 1, 100.0, 0, 0, 0.0),
    }


def test_backfill_rewrites_only_partitions_with_new_payments(spark, tmp_path):
    raw_df = make_raw_df(spark, [make_payment(step=step) for step in (-22, 24, 25, 49)])
    summary = incremental.DailySummary(spark, str(tmp_path))
    summary.build(raw_df)
    unaffected_files = {
        file
        for file in summary.table.read().inputFiles()
        if "day_number=1/" not in file
    }
    messages = [
        make_message(1, step=3),
        make_message(1, step=3),
        make_message(2, step=None),
        make_message(3, step=25, type="DEBIT"),
    ]

    assert summary.backfill(raw_df, make_feed_df(spark, messages)) == [1]
    assert unaffected_files <= set(summary.table.read().inputFiles())
    mtimes_after_backfill = get_parquet_mtimes(tmp_path)
    assert summary.backfill(raw_df, make_feed_df(spark, messages)) == []
    assert get_parquet_mtimes(tmp_path) == mtimes_after_backfill

    assert summary.backfill(
        raw_df,
        make_feed_df(spark, [*messages, make_message(4, step=72, nameOrig="C5")]),
    ) == [3]
    assert sorted(
        rows(
            summary.table.read(),
            "day_number",
            "txns",
            "added_txns",
            "senders",
            "restated",
        )
    ) == [
        (1, 3, 1, 1, True),
        (2, 1, 0, 1, False),
        (3, 2, 1, 2, True),
    ]


@pytest.mark.parametrize("order", list(permutations(["monday", "tuesday"])))
def test_merge_reviews_is_independent_of_batch_order(spark, tmp_path, order):
    batches = {
        "monday": [
            review(9, 1, 750, 0),
            review(3, 1, 760, 0),
            review(8, 2, None, 1),
            review(20, 99, 750, 1),
        ],
        "tuesday": [
            review(4, 1, 760, 1),
            review(5, 1, 770, None),
            review(1, 2, 1, 0),
            review(21, 4, 750, 1),
        ],
    }
    store = LabelStore(spark, str(tmp_path))
    messages = [
        make_message(1),
        make_message(1),
        make_message(2),
        make_message(3, isFraud=2),
        make_message(4, type="DEBIT"),
    ]
    store.store_messages(make_feed_df(spark, messages))
    for batch_id in order:
        reviews_df = make_df(spark, batches[batch_id], LABEL_REVIEWS)
        with stopping_before_publishing(store.messages):
            store.merge_reviews(reviews_df, batch_id)
        assert [store.merge_reviews(reviews_df, batch_id) for _ in range(2)] == [
            True,
            False,
        ]
    assert sorted(rows(store.read())) == [
        (1, 0, 0, 1, 4, 4),
        (2, 0, 0, 0, 1, 2),
        (3, 0, 2, 2, None, 0),
    ]
    assert sorted(rows(store.unmatched.read(), "review_id")) == [(20,), (21,)]


def test_full_refresh_allows_reprocessing_unmatched_reviews(spark, tmp_path):
    store = LabelStore(spark, str(tmp_path))
    reviews_df = make_df(spark, [review(7, 2, 750, 1)], LABEL_REVIEWS)
    for messages, expected_unmatched in (
        ([make_message(1)], [(7,)]),
        ([make_message(1), make_message(2)], []),
    ):
        store.store_messages(make_feed_df(spark, messages))
        assert store.merge_reviews(reviews_df, "monday")
        assert rows(store.unmatched.read(), "review_id") == expected_unmatched
    assert sorted(rows(store.read(), "message_id", "is_fraud")) == [(1, 0), (2, 1)]


def test_add_messages_preserves_reviewed_labels(spark, tmp_path):
    store = LabelStore(spark, str(tmp_path))
    store.store_messages(make_feed_df(spark, [make_message(1)]))
    store.merge_reviews(make_df(spark, [review(7, 1, 750, 1)], LABEL_REVIEWS), "monday")
    store.add_messages(
        make_feed_df(
            spark, [make_message(1), make_message(2, 800), make_message(3, 801)]
        ),
        800,
    )
    assert sorted(rows(store.read(), "message_id", "is_fraud", "reviews")) == [
        (1, 1, 1),
        (2, 0, 0),
    ]


def test_small_upsert_does_not_rewrite_account_files(spark, tmp_path):
    raw_df = make_raw_df(
        spark, [make_payment(nameOrig=f"C{n}", amount=n) for n in range(5000)]
    )
    accounts_table = incremental.store_accounts(raw_df, str(tmp_path))
    initial_files = set(accounts_table.read().inputFiles())
    incremental.upsert_accounts(
        accounts_table, make_feed_df(spark, [make_message(1)]), 744
    )
    assert initial_files < set(accounts_table.read().inputFiles())
    assert rows(
        accounts_table.read().filter("total_transactions > 1"),
        "origin_account",
        "total_amount_sent",
    ) == [("C1", 101)]


def test_small_review_batches_do_not_rewrite_message_files(spark, tmp_path):
    store = LabelStore(spark, str(tmp_path))
    store.store_messages(make_feed_df(spark, [make_message(n) for n in range(20_000)]))
    initial_files = set(store.read().inputFiles())
    for batch_id, review_row in (
        ("monday", review(7, 1, 750, 0)),
        ("tuesday", review(8, 1, 760, 1)),
    ):
        store.merge_reviews(make_df(spark, [review_row], LABEL_REVIEWS), batch_id)
    assert initial_files < set(store.read().inputFiles())
    assert rows(
        store.read().filter("reviews > 0"), "message_id", "is_fraud", "reviews"
    ) == [(1, 1, 2)]
