"""Tests for atomic commits, idempotent loads and lossless round trips in the table sinks."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskmill.domain import TRANSACTION_TYPES
from riskmill.sinks import bucketed
from riskmill.sinks.clustered import read_cluster, write_clustered
from riskmill.sinks.scratch import ScratchSpace, get_checkpoint_dir
from riskmill.sinks.table import KeyedTable, Load, Table, publish_table, publish_view
from riskmill.sources.dataset import raw_transactions
from tests.support import bag, get_parquet_mtimes, get_physical_plan, rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path))


def collect_sorted_ids(df):
    return sorted(value for (value,) in rows(df, "id"))


def test_publish_table_preserves_schema_and_rows(spark, awkward_dir, tmp_path):
    raw_df = raw_transactions(spark, awkward_dir)
    published_df = publish_table(raw_df, str(tmp_path / "with space"))
    assert published_df.schema == raw_df.schema
    assert bag(published_df) == bag(raw_df)


def test_published_view_is_queryable_with_sql(spark):
    publish_view(spark.range(3), "three_rows")
    assert collect_sorted_ids(spark.sql("SELECT id FROM three_rows")) == [0, 1, 2]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.replace(spark.range(2))
    table.replace(spark.range(5, 7))
    assert (
        collect_sorted_ids(snapshot_df),
        collect_sorted_ids(table.read(table.version(1))),
        collect_sorted_ids(table.read()),
    ) == ([0, 1], [0, 1], [5, 6])
    assert len(table.superseded()) == 1


def test_partial_write_is_not_visible_to_readers(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).select(
                F.expr("if(id = 99, raise_error('disk full'), id) AS id")
            )
        )
    assert collect_sorted_ids(table.read()) == [0, 1]


@pytest.mark.parametrize("schema", [None, "id long"])
def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, table, schema):
    table.replace(spark.range(2))
    table.replace(spark.range(2))
    table.draft(spark.range(2))
    reader = spark.read.schema(schema) if schema else spark.read
    with pytest.raises(Exception, match="README.txt"):
        reader.option("recursiveFileLookup", True).parquet(table.path).collect()


def test_auto_compaction_limits_folder_count_without_rewriting_large_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr("riskmill.sinks.table.MAX_FOLDERS", 4)
    base_files = set(table.replace(spark.range(-50_000, 0)).inputFiles())
    for position in range(9):
        table.append(
            spark.range(position, position + 1, numPartitions=1),
            Load("queue", position),
        )
        assert table.version().number == position + 2
        assert len(table.version().folders) <= 4
    assert base_files < set(table.read().inputFiles())
    assert collect_sorted_ids(table.read()) == list(range(-50_000, 9))


@pytest.mark.parametrize(
    ("filter_keys", "broadcast_bytes"), [(10, 0), (0, 1000), (0, 0)]
)
def test_lookup_prunes_buckets_by_key(
    spark, tmp_path, monkeypatch, filter_keys, broadcast_bytes
):
    monkeypatch.setattr(bucketed, "FILTER_KEYS", filter_keys)
    monkeypatch.setattr(bucketed, "BROADCAST_BYTES", broadcast_bytes)
    names_df = spark.range(100).selectExpr("id", "string(nullif(id, 0)) AS name")
    table = bucketed.BucketedTable.write(names_df, str(tmp_path), "name", buckets=5)
    assert bag(table.read()) == bag(names_df)
    for file in get_parquet_mtimes(tmp_path):
        if 7 not in pq.ParquetFile(file).read()["id"].to_pylist():
            file.write_text("reading this would fail")
    matched_df = table.rows_for(names_df.filter("id IN (0, 7)"))
    assert rows(matched_df) == [(7, "7")]
    assert ("EqualTo(name,7)" in get_physical_plan(matched_df)) == bool(filter_keys)


def test_failed_audit_prevents_publish(spark, table):
    def failing_audit(df):
        raise ValueError(collect_sorted_ids(df))

    with pytest.raises(ValueError, match=r"\[0, 1\]"):
        table.replace(spark.range(2), audit=failing_audit)
    assert not table.exists()


def test_concurrent_write_conflict_rejects_later_commit(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(spark.range(2), audit=lambda _: table.replace(spark.range(7, 8)))
    assert collect_sorted_ids(table.read()) == [7]


def test_reading_missing_table_raises_unless_schema_is_declared(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert collect_sorted_ids(Table(spark, table.path, schema="id long").read()) == []


def test_append_is_idempotent_after_compaction(spark, table):
    assert table.append(spark.range(0, 2), Load("queue", 0))
    assert table.append(spark.range(2, 4), Load("queue", 5))
    table.compact()
    assert not table.append(spark.range(0, 2), Load("queue", 0))
    assert table.append(spark.range(4, 5), Load("other queue", 0))
    assert collect_sorted_ids(table.read()) == [0, 1, 2, 3, 4]
    assert len(table.version().folders) == 2


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(ValueError, match="schema"):
        table.append(spark.range(2).toDF("other"), Load("queue"))
    assert collect_sorted_ids(table.read()) == [0, 1]


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["day"])
    table.replace(spark.range(3).selectExpr("nullif(id, 0) AS day", "'old' AS state"))
    table.replace_partitions(
        spark.range(2, 4).selectExpr("id AS day", "'new' AS state")
    )
    assert set(rows(table.read())) == {
        (None, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    }


@pytest.mark.parametrize(("fold_share", "most_folders"), [(0, 1), (100, 4)])
def test_merge_result_is_independent_of_compaction_threshold(
    spark, tmp_path, fold_share, most_folders
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        fold_share,
    )
    for position in (1, 2, 2, 3, 4, 1):
        table.merge(
            spark.range(position).selectExpr("id", "1L AS n"), Load("queue", position)
        )
        last_position = table.version().loads["queue"]
        assert sorted(rows(table.read())) == [
            (key, last_position - key) for key in range(last_position)
        ]
        assert len(table.version().folders) == min(last_position, most_folders)


def test_plain_table_read_rejects_unmerged_loads(spark, table):
    keyed_table = KeyedTable(
        spark, table.path, lambda df: df.distinct(), fold_share=100
    )
    for position in (1, 2):
        keyed_table.merge(spark.range(position), Load("queue", position))
    with pytest.raises(ValueError, match="unmerged"):
        table.read()
    keyed_table.compact()
    assert collect_sorted_ids(table.read()) == [0, 1]


def test_clustered_write_preserves_unknown_types_and_separates_known_types(
    spark, awkward_dir, tmp_path
):
    raw_df = raw_transactions(spark, awkward_dir)
    assert bag(write_clustered(raw_df, str(tmp_path))) == bag(raw_df)
    for value in ("TRANSFER", "transfer", "", None):
        assert bag(read_cluster(spark, str(tmp_path), value)) == bag(
            raw_df.filter(raw_df.type.eqNullSafe(value))
        )
    for file in get_parquet_mtimes(tmp_path):
        types = set(pq.ParquetFile(file).read(["type"])["type"].to_pylist())
        assert len(types) == 1 or types.isdisjoint(TRANSACTION_TYPES)


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    scratch = ScratchSpace(spark, "trial")
    first = scratch.save(spark.range(4), total=F.sum("id"))
    assert (first.count, first.totals) == (4, {"total": 6})
    assert first.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    second = scratch.advance(first, first.rows.filter("id > 1"))
    assert not Path(first.path).exists()
    with pytest.raises(ValueError):
        ScratchSpace(spark, "trial").discard(second)
    third = scratch.save(second.rows)
    scratch.keep_only(second)
    assert not Path(third.path).exists()
    assert collect_sorted_ids(second.rows) == [2, 3]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
