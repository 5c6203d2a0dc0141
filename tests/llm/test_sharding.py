"""Test that shards contain each row exactly once and are balanced, shuffled and independent of input partitioning."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskmill.llm import queries, sharding
from riskmill.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import EDGE_CASE_DOCUMENTS, table, with_conflicting_columns
from tests.support import bag, get_parquet_mtimes, rows


def expected_balanced_slots(num_rows, num_shards):
    return sorted((n % num_shards, n // num_shards) for n in range(num_rows))


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates(np.arange(3), rng)) for _ in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )


def test_shuffle_order_is_uncorrelated_and_depends_only_on_seed(spark):
    documents_df = table(spark, [(n, "text") for n in range(1003)])
    baseline, repartitioned, reseeded = (
        sorted(
            rows(
                shuffle_into_shards(input_df, 7, seed, bucket_bytes=5000),
                "shard",
                "slot",
                "doc_id",
            )
        )
        for input_df, seed in (
            (documents_df, 1),
            (documents_df.repartition(5), 1),
            (documents_df, 2),
        )
    )
    assert baseline == repartitioned != reseeded
    assert [row[:2] for row in baseline] == expected_balanced_slots(1003, 7)
    doc_ids = [doc_id for *_, doc_id in baseline]
    assert sorted(doc_ids) == list(range(1003))
    assert (
        abs(np.corrcoef(doc_ids, range(1003))[0, 1]) < 0.1
        and abs(np.corrcoef(doc_ids[1:], doc_ids[:-1])[0, 1]) < 0.1
    )


def test_write_shards_preserves_edge_case_rows_and_distributes_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "_COPIES_PER_CHUNK", 7)
    records = [
        *EDGE_CASE_DOCUMENTS,
        *[(-1, "flood")] * 200,
        *((n, "text") for n in range(400)),
        (-2, "long" * 500_000),
    ]
    documents_df = with_conflicting_columns(table(spark, records))
    shards_df = write_shards(documents_df, str(tmp_path / "shards"), 4)
    assert bag(shards_df.drop("shard", "slot")) == bag(
        documents_df.drop("shard", "slot")
    )
    assert sorted(rows(shards_df, "shard", "slot")) == expected_balanced_slots(
        len(records), 4
    )
    assert max(bag(shards_df.filter("doc_id = -1"), "shard").values()) < 75
    for file in get_parquet_mtimes(tmp_path):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_preserves_timestamp_nested_and_decimal_columns_in_non_utc_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    extra_columns = (
        "timestamp'2020-01-01' AS at",
        "map('a', array(timestamp'2021-01-01', NULL)) AS seen",
        "1.50 AS price",
    )
    documents_df = table(session, [(1, "a"), (2, None)]).selectExpr("*", *extra_columns)
    assert sorted(
        rows(shuffle_into_shards(documents_df, 2), *documents_df.columns)
    ) == rows(documents_df)


@pytest.mark.parametrize("count", [0, 2])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    shards_df = write_shards(
        table(spark, [(n, "text") for n in range(count)]), str(tmp_path / "shards"), 5
    )
    assert sorted(rows(shards_df, "shard", "slot")) == expected_balanced_slots(count, 5)


def test_all_sample_documents_are_sharded_unchanged(spark, small_dir):
    manifest_df = queries.shuffled_shards(spark, small_dir)
    documents = rows(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = Counter(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in documents
    )
    assert bag(manifest_df, "doc_id", "size", "text_crc32") == expected
    assert sorted(rows(manifest_df, "shard", "slot")) == expected_balanced_slots(
        len(documents), queries.NUM_SHARDS
    )
