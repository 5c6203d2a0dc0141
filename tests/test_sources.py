"""Tests for payment source formats, file landing, sampling and date-sharded tables."""

import math
from collections import Counter

import pytest

from riskmill.operators import parsing
from riskmill.operators.quality import DataQualityError
from riskmill.operators.sampling import sample_keep_positives
from riskmill.operators.sessions import count_sessions_per_shard
from riskmill.plans import landing
from riskmill.queries.exploration import sample_keeping_all_fraud
from riskmill.sinks import table
from riskmill.sinks.table import publish_table
from riskmill.sources import schemas
from riskmill.sources.dataset import raw_transactions, web_sessions
from riskmill.sources.shards import scan_shards, write_shards
from riskmill.sources.transactions import FORMATS, fingerprint, scan_transactions
from tests.support import bag, make_df, rows, write_parquet

VALID_CSV_LINE = "1,TRANSFER,2.5E6,C1,3e6,500000.00,C2,0,2500000,1,0"
VALID_ROW = (1, "TRANSFER", 2.5e6, "C1", 3e6, 5e5, "C2", 0.0, 2.5e6, 1, 0)


def deliver(directory, lines_by_file):
    directory.mkdir(exist_ok=True)
    for filename, lines in lines_by_file.items():
        (directory / filename).write_text("\n".join(lines), encoding="utf-8")
    return str(directory)


@pytest.mark.parametrize("format", FORMATS)
def test_each_format_round_trips_and_fingerprint_detects_changes(
    spark, boundary, tmp_path, format
):
    source = "landed_payments" if format == "table" else str(tmp_path / "raw")

    def write_and_fingerprint(df):
        if format == "table":
            df.select(df.columns[::-1]).createOrReplaceTempView(source)
        elif format == "landed":
            publish_table(df, source)
        else:
            df.coalesce(1).write.mode("append").option("header", True).format(
                format
            ).save(source)
        return fingerprint(spark, source, format)

    initial_fingerprint = write_and_fingerprint(boundary)
    scanned_df = scan_transactions(spark, source, format)
    assert scanned_df.schema == schemas.RAW_TRANSACTIONS
    assert bag(scanned_df) == bag(boundary)
    assert (
        initial_fingerprint
        == fingerprint(spark, source, format)
        != write_and_fingerprint(boundary.limit(3))
    )


def test_unknown_format_is_rejected(spark):
    with pytest.raises(ValueError, match="xlsx"):
        scan_transactions(spark, "payments", "xlsx")


def test_every_line_is_skipped_quarantined_or_stored(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    malformed_line = " 7 , cash ,NaN,,  ,+1,C2 ,x,1e999,7.5,"
    files = {
        "drop 1+a%.csv": [
            parsing.HEADER,
            VALID_CSV_LINE,
            "",
            "  ",
            parsing.HEADER,
            VALID_CSV_LINE + "\r",
            "1;2;3",
        ],
        "drop_2.csv": [malformed_line, VALID_CSV_LINE + ","],
    }
    landed_df = landing.land_files(
        spark, deliver(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert bag(landed_df) == {
        VALID_ROW: 2,
        (7, " cash ", None, None, None, 1.0, "C2 ", None, None, None, None): 1,
    }
    quarantine_df = landing.LandingZone(spark, str(tmp_path / "out")).quarantine.read()
    assert set(rows(quarantine_df)) == {
        ("drop 1+a%.csv", "1;2;3"),
        ("drop_2.csv", VALID_CSV_LINE + ","),
    }


def test_load_replaces_previous_load_only_if_validation_passes(
    spark, tmp_path, monkeypatch
):
    target = str(tmp_path / "out")
    max_label_line = VALID_CSV_LINE.replace(",1,0", f",{2**63 - 1},0")
    landing.land_files(
        spark,
        deliver(tmp_path / "first", {"a.csv": [*[max_label_line] * 3, "first"]}),
        target,
    )
    landing.land_files(
        spark,
        deliver(tmp_path / "second", {"a.csv": [VALID_CSV_LINE, "second"]}),
        target,
    )
    original_write = table.write_parquet
    monkeypatch.setattr(
        table,
        "write_parquet",
        lambda df, *args: original_write(df.replace(2**63 - 1, 0), *args),
    )
    with pytest.raises(DataQualityError):
        landing.land_files(spark, str(tmp_path / "first"), target)
    zone = landing.LandingZone(spark, target)
    assert (rows(zone.raw.read()), rows(zone.quarantine.read())) == (
        [VALID_ROW],
        [("a.csv", "second")],
    )


def test_landing_accepts_directory_of_part_files_with_no_valid_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    deliver(
        tmp_path / "in" / "monday", {"part-0": ["x"], "part-1": ["y", parsing.HEADER]}
    )
    assert (
        rows(
            landing.land_files(
                spark, str(tmp_path / "in"), str(tmp_path / "out"), in_folders=True
            )
        )
        == []
    )
    zone = landing.LandingZone(spark, str(tmp_path / "out"))
    assert sorted(rows(zone.quarantine.read())) == [("monday", "x"), ("monday", "y")]
    assert fingerprint(spark, zone.raw.path, "landed")


def test_sample_keeps_all_fraud_and_samples_groups_proportionally(spark, medium_dir):
    population = Counter(raw_transactions(spark, medium_dir).collect())
    sample = Counter(sample_keeping_all_fraud(spark, medium_dir).collect())
    assert sample <= population
    assert all(
        sample[row] == count for row, count in population.items() if row.isFraud == 1
    )

    non_fraud = [
        row for row, count in population.items() if row.isFraud != 1 and count == 1
    ]
    ((top_sender, _),) = Counter(row.nameOrig for row in non_fraud).most_common(1)
    by_type = [
        [row for row in non_fraud if row.type == txn_type]
        for txn_type in {row.type for row in non_fraud}
    ]
    for group in (
        non_fraud,
        [row for row in non_fraud if row.nameOrig == top_sender],
        *by_type,
    ):
        expected = 0.04 * len(group)
        assert (
            abs(sum(row in sample for row in group) - expected)
            <= 4 * math.sqrt(expected) + 2
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    raw_df = raw_transactions(spark, small_dir)
    sample = bag(sample_keep_positives(raw_df, 0.2, seed=1))
    assert sample == bag(
        sample_keep_positives(raw_df.repartition(5).checkpoint(), 0.2, seed=1)
    )
    assert sample != bag(sample_keep_positives(raw_df, 0.2, seed=2))
    assert bag(sample_keep_positives(raw_df, 0)) == bag(raw_df.filter("isFraud = 1"))
    assert bag(sample_keep_positives(raw_df, 1)) == bag(raw_df)


def test_sample_missing_fraud_rows_is_not_published(boundary, tmp_path, monkeypatch):
    monkeypatch.setattr(
        landing, "sample_keep_positives", lambda df, *_: df.filter("step > 1")
    )
    with pytest.raises(DataQualityError, match="1 of 2"):
        landing.store_sample(boundary, str(tmp_path))


def test_shards_preserve_nested_hits(spark, awkward_dir, tmp_path):
    sessions_df = web_sessions(spark, awkward_dir)
    shards_df = scan_shards(
        spark, write_shards(sessions_df, str(tmp_path / "shards")), "0", "9"
    )
    json_expr = "to_json(struct(session_id, visitor_id, hits))"
    assert bag(shards_df.selectExpr("day", json_expr)) == bag(
        sessions_df.selectExpr("shard_day", json_expr)
    )


def test_scan_prunes_shards_outside_date_range(spark, tmp_path):
    for day, count in {"20170801": 2, "20170807": 1}.items():
        write_parquet(
            tmp_path / f"visits_{day}" / "a.parquet",
            [{"session_id": 1}] * count,
            schemas.SESSION_SHARD,
        )
    for day in ("20170731", "20170808"):
        deliver(tmp_path / f"visits_{day}", {"a.parquet": ["reading this would fail"]})
    prefix = f"{tmp_path}/visits_"
    week_df = scan_shards(spark, prefix, "20170801", "20170807")
    assert rows(count_sessions_per_shard(week_df)) == [("20170801", 2), ("20170807", 1)]
    assert (
        rows(
            count_sessions_per_shard(scan_shards(spark, prefix, "20170802", "20170806"))
        )
        == []
    )


def test_shard_suffixes_that_need_path_escaping_round_trip(spark, tmp_path):
    days = ["2017/08/01", "20170801 ", "20170801+1", "20170801%41", "20170801é"]
    sessions_df = make_df(
        spark,
        [{"session_id": 1, "shard_day": day} for day in days],
        schemas.WEB_SESSIONS,
    )
    shards_df = scan_shards(
        spark, write_shards(sessions_df, str(tmp_path / "shards")), "2017/", "2018"
    )
    assert sorted(rows(shards_df, "day")) == [(day,) for day in sorted(days)]
