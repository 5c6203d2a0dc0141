"""Test the CLI end to end, from file ingestion to the dashboard."""

import pytest

from riskmill.cli import main
from riskmill.plans.labels import LabelStore
from riskmill.sinks.table import Table
from riskmill.sources.schemas import LABEL_REVIEWS, RAW_TRANSACTIONS, TRANSACTION_FEED
from tests.support import (
    SUSPICIOUS_OVERRIDES,
    make_message,
    make_payment,
    review,
    rows,
    write_parquet,
)


def test_pipeline_runs_end_to_end(spark, tmp_path):
    def run_cli(command):
        return main(command.format(tmp_path).split())

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "1,TRANSFER,5,C1,5,0,C2,0,0,1,0\n2,REFUND,5,C1,5,0,C2,0,5,0,0\n"
    )
    write_parquet(
        tmp_path / "feed" / "a.parquet",
        [make_message(1, **SUSPICIOUS_OVERRIDES)],
        TRANSACTION_FEED,
    )
    build_command = "build {0}/landed/raw_transactions {0}/star --format landed"

    assert run_cli("land {0}/in {0}/landed") == 0
    assert (
        run_cli(
            "sample {0}/landed/raw_transactions {0}/sample --format landed --fraction 0"
        )
        == 0
    )
    assert run_cli(f"{build_command} --on-defects stop") == 1
    assert run_cli(f"{build_command} --resume") == 1
    assert run_cli(f"{build_command} --on-defects quarantine") == 0
    assert run_cli("stream {0}/feed {0}/live --job alerts --star {0}/star") == 0
    assert run_cli("load-feed {0}/feed {0}/star --through-hour 744") == 0
    assert run_cli("dashboard {0}/star {0}/dashboard") == 0
    assert (
        run_cli(
            "publish {0}/landed/raw_transactions {0}/star from_the_shell --format landed"
        )
        == 0
    )
    assert (
        run_cli(
            "evidence {0}/landed/raw_transactions {0}/star {0}/evidence --format landed"
        )
        == 0
    )

    assert rows(Table(spark, f"{tmp_path}/sample").read(), "isFraud") == [(1,)]
    assert rows(
        Table(spark, f"{tmp_path}/live/alerts").read(), "message_id", "prior_flagged"
    ) == [(1, 1)]
    catalog_sql = "SELECT step_hour FROM from_the_shell.fct_transactions JOIN from_the_shell.dim_time USING (step_hour)"
    assert sorted(rows(spark.newSession().sql(catalog_sql))) == [(1,), (744,)]
    assert sorted(
        rows(Table(spark, f"{tmp_path}/evidence").read(), "account", "step_hour")
    ) == [("C1", 1), ("C1", 744)]
    scorecards_df = (
        Table(spark, f"{tmp_path}/dashboard").read().filter("tile = 'scorecards'")
    )
    assert rows(scorecards_df, "txns", "frauds", "flagged") == [(2, 1, 2)]

    unscored_types_sql = "SELECT type FROM raw_transactions EXCEPT SELECT transaction_type FROM fct_transactions"
    path_args = [f"{tmp_path}/landed/raw_transactions", f"{tmp_path}/star"]
    assert (
        main(
            [
                "sql",
                *path_args,
                unscored_types_sql,
                "--format",
                "landed",
                "--target",
                f"{tmp_path}/answer",
            ]
        )
        == 0
    )
    assert rows(Table(spark, f"{tmp_path}/answer").read()) == [("REFUND",)]


def test_incremental_commands_create_tables_and_are_idempotent(spark, tmp_path):
    raw_path = write_parquet(
        tmp_path / "raw.parquet", [make_payment()], RAW_TRANSACTIONS
    )
    feed_path = write_parquet(
        tmp_path / "feed.parquet", [make_message(1, step=2)] * 2, TRANSACTION_FEED
    )
    reviews_path = write_parquet(
        tmp_path / "reviews.parquet", [review(9, 1, 750, 1)], LABEL_REVIEWS
    )
    for _ in range(2):
        assert (
            main(
                [
                    "load-accounts",
                    raw_path,
                    feed_path,
                    f"{tmp_path}/accounts",
                    "--through-hour",
                    "744",
                ]
            )
            == 0
        )
        assert main(["backfill", raw_path, feed_path, f"{tmp_path}/days"]) == 0
        assert (
            main(
                [
                    "merge-reviews",
                    feed_path,
                    reviews_path,
                    f"{tmp_path}/labels",
                    "--through-hour",
                    "744",
                ]
            )
            == 0
        )
    assert rows(
        Table(spark, f"{tmp_path}/accounts").read(),
        "origin_account",
        "total_transactions",
    ) == [("C1", 2)]
    assert rows(
        Table(spark, f"{tmp_path}/days").read(), "day_number", "txns", "added_txns"
    ) == [(1, 2, 1)]
    assert rows(
        LabelStore(spark, f"{tmp_path}/labels").read(), "is_fraud", "reviews"
    ) == [(1, 1)]


def test_downstream_jobs_inherit_star_build_config(spark, tmp_path):
    raw_path = write_parquet(
        tmp_path / "raw.parquet", [make_payment()], RAW_TRANSACTIONS
    )
    star_path = f"{tmp_path}/star"
    write_parquet(tmp_path / "feed" / "a.parquet", [make_message(1)], TRANSACTION_FEED)
    assert (
        main(
            [
                "build",
                raw_path,
                star_path,
                "--large-amount",
                "100",
                "--threshold",
                "1",
                "--on-defects",
                "stop",
            ]
        )
        == 0
    )
    assert main(["triage", star_path, f"{tmp_path}/queues"]) == 0
    assert (
        main(
            [
                "stream",
                f"{tmp_path}/feed",
                f"{tmp_path}/live",
                "--job",
                "hourly",
                "--star",
                star_path,
            ]
        )
        == 0
    )
    assert rows(Table(spark, f"{tmp_path}/queues").read(), "route") == [("review",)]
    assert rows(Table(spark, f"{tmp_path}/live/hourly_activity").read(), "flagged") == [
        (1,)
    ]


def test_runs_query_by_name(spark, small_dir, capsys):
    assert main(["query", "load_totals", small_dir]) == 0
    assert "row_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "query no_such_query data",
        "stream a b --job alerts",
        "build a b --resume --on-defects stop",
    ],
)
def test_invalid_arguments_exit_with_usage_error(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


@pytest.mark.parametrize(
    "command",
    [
        "dashboard {0} {0}/out",
        "build {0} {0}/out --format landed --resume",
        "stream {0} {0} --job hourly --star {0}",
    ],
)
def test_missing_table_error_includes_path(spark, tmp_path, capsys, command):
    assert main(command.format(tmp_path).split()) == 2
    assert str(tmp_path) in capsys.readouterr().err
