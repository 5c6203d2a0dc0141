"""The main batch job: build and test the star schema from the raw table.

The scoring mart and the fact table are materialized because reports read them repeatedly. Staging, the
features and the dimensions are views. Materializing needs no shuffle, only a scan, a filter and a write.

The fact table is always published last, and its metadata pins the matching versions of the other tables.
If a job fails at any point, readers still get a consistent snapshot of the last completed build or load.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, fields, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN, FRAUD_TYPES, Screen
from riskmill.functions import money_parts, money_sum, sum_of_parts, total_where
from riskmill.operators import quality, scoring, star
from riskmill.operators.grids import create_report_df
from riskmill.operators.skew import limit_scan_partitions
from riskmill.plans.incremental import FEED_SOURCE, filter_unloaded_messages
from riskmill.sinks.table import Load, Table, Version, publish_view
from riskmill.sources.feed import deduplicate_messages
from riskmill.sources.schemas import RAW_TRANSACTIONS
from riskmill.sources.transactions import fingerprint, scan_transactions

# How a build and its subsequent incremental loads handle failed data quality tests.
DEFECT_POLICIES = REPORT, STOP, QUARANTINE = ("report", "stop", "quarantine")

_BUILD = "build"


@dataclass(frozen=True)
class Star:
    """The seven models of one build, in dependency order. Later builds do not affect the materialized ones."""

    stg_transactions: DataFrame
    int_transactions_features: DataFrame
    mart_suspicious_activity: DataFrame
    fct_transactions: DataFrame
    dim_time: DataFrame
    dim_accounts: DataFrame
    dim_transaction_types: DataFrame

    @classmethod
    def around(cls, raw: DataFrame, mart: DataFrame, fact: DataFrame) -> Star:
        """Create a star schema from an existing mart and fact table, deriving the other models as views."""
        staged = scoring.stg_transactions(raw)
        features = scoring.int_transactions_features(staged)
        dimensions = (
            star.dim_time(staged),
            star.dim_accounts(mart),
            star.dim_transaction_types(staged),
        )
        return cls(staged, features, mart, fact, *dimensions)

    def with_counts(self, hourly: DataFrame) -> Star:
        """Return a copy whose time and type dimensions read pre-aggregated ``hourly_counts`` instead of staging."""
        type_dim = star.dim_transaction_types(hourly, counted=True)
        return replace(
            self, dim_time=star.dim_time(hourly), dim_transaction_types=type_dim
        )

    def models(self) -> dict[str, DataFrame]:
        """Return the models keyed by name."""
        return {model.name: getattr(self, model.name) for model in fields(self)}

    def dimensions(self) -> dict[str, DataFrame]:
        """Map each foreign key of the fact table to its dimension."""
        return {
            "transaction_type": self.dim_transaction_types,
            "origin_account": self.dim_accounts,
            "step_hour": self.dim_time,
        }

    def publish(self) -> Star:
        """Register each model as a SQL view under its name."""
        return Star(
            **{name: publish_view(model, name) for name, model in self.models().items()}
        )

    def test_report(self, hourly: DataFrame | None = None) -> DataFrame:
        """Return the results of the five staging tests and the fact table's three relationship tests.

        Pass ``hourly_counts`` that include the ``defect_counts`` aggregates to avoid rescanning staging.
        """
        if hourly is None:
            report = quality.staging_report(self.stg_transactions)
            dimensions = self.dimensions()
        else:
            report = quality.staging_report(hourly, counted=True)
            dimensions = self.with_counts(hourly).dimensions()
        return report.unionByName(
            quality.relationship_report(self.fct_transactions, dimensions)
        )

    def require_tests(self) -> None:
        """Raise ``DataQualityError`` if any of the eight tests fails."""
        _require_tests_passed(self.test_report())


@dataclass(frozen=True)
class StarVersions:
    """The table versions that make up one published snapshot of the star schema."""

    arrivals: Version = field(default_factory=Version)
    quarantine: Version = field(default_factory=Version)
    mart: Version = field(default_factory=Version)
    fact: Version = field(default_factory=Version)


class Warehouse:
    """Manages full builds and incremental loads of the materialized models under one target directory.

    ``arrivals`` holds the transactions loaded incrementally on top of the raw table. ``test_report`` holds the results
    of the last ungated build, and ``test_log`` those of every quality-gated build and every load, passed or failed.
    ``incoming`` and ``hourly_counts`` are scratch tables: each run overwrites them and reads only its own output.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target
        self.arrivals = Table(spark, f"{target}/arrived_transactions")
        self.mart = Table(spark, f"{target}/mart_suspicious_activity")
        self.fact = Table(spark, f"{target}/fct_transactions")
        self.quarantine = Table(spark, f"{target}/quarantine")
        self.test_report = Table(spark, f"{target}/test_report")
        self.test_log = Table(spark, f"{target}/test_log")
        self.incoming = Table(spark, f"{target}/incoming_transactions")
        self.hourly_counts = Table(spark, f"{target}/hourly_counts")

    def store_mart(
        self,
        raw: DataFrame,
        screen: Screen = DEFAULT_SCREEN,
        source_state: str | None = None,
        resume: bool = False,
    ) -> DataFrame:
        """Overwrite the scoring mart, recording the source fingerprint in its metadata.

        With ``resume``, reuse the existing mart if its fingerprint and settings match.
        """
        metadata = {
            "screen": asdict(screen),
            "on_defects": REPORT,
            "source_state": source_state,
        }
        mart_version = self.mart.version()
        if (
            resume
            and source_state is not None
            and metadata.items() <= mart_version.notes.items()
        ):
            return self.mart.read(mart_version)
        return self.mart.replace(scoring.score_payments(raw, screen), metadata)

    def store_fact(self) -> DataFrame:
        """Materialize the fact table from the current mart, unless it is already up to date."""
        mart_version = self.mart.published()
        fact_version = self.fact.version()
        metadata = mart_version.notes | {"mart_version": mart_version.number}
        if fact_version.notes != metadata:
            fact = star.fct_transactions(self.mart.read(mart_version))
            fact_version = self.fact.draft(
                fact, Version(loads=mart_version.loads), notes=metadata
            )
            self.fact.publish(fact_version)
        return self.fact.read(fact_version)

    def build(self, raw: DataFrame, screen: Screen = DEFAULT_SCREEN) -> Star:
        """Build and publish all models. Rows that fail a test are not dropped."""
        return Star.around(
            raw, self.store_mart(raw, screen), self.store_fact()
        ).publish()

    def store_test_report(self, star_schema: Star) -> DataFrame:
        """Test the current build and store the report, unless one exists for this fact table version."""
        metadata = {"fact_version": self.fact.version().number}
        report_version = self.test_report.version()
        if report_version.notes == metadata:
            return self.test_report.read(report_version)
        return self.test_report.replace(star_schema.test_report(), metadata)

    def screen(self) -> Screen:
        """Return the last completed build's settings, so other jobs can score new transactions consistently."""
        return Screen(**self.fact.published().notes["screen"])

    def published(self) -> StarVersions:
        """Return the versions of the last completed build or load, ignoring newer ones the fact table does not pin."""
        fact_version = self.fact.published()
        tables = {
            "arrivals": self.arrivals,
            "quarantine": self.quarantine,
            "mart": self.mart,
        }
        pinned = {
            name: table.version(fact_version.notes.get(f"{name}_version", 0))
            for name, table in tables.items()
        }
        return StarVersions(**pinned, fact=fact_version)

    def open(self, raw: DataFrame) -> Star:
        """Read the published star schema. Staging unions the accepted rows of ``raw`` with later incremental loads."""
        versions = self.published()
        if versions.fact.notes.get("on_defects") == QUARANTINE:
            raw, _ = quality.split_by_staging_tests(raw)
        if versions.arrivals.number:
            raw = raw.unionByName(self.arrivals.read(versions.arrivals))
        mart = (
            self.mart.read(versions.mart)
            if versions.mart.number
            else scoring.score_payments(raw, self.screen())
        )
        return Star.around(raw, mart, self.fact.read(versions.fact)).publish()

    def build_if_tests_pass(
        self, raw: DataFrame, screen: Screen = DEFAULT_SCREEN
    ) -> DataFrame:
        """Publish a build only if all eight tests pass, otherwise keep the last good one. Return each model's status.

        Staging is tested before downstream models are built, and the fact table before anything is published.
        """
        failures = self._log_tests(
            quality.staging_report(scoring.stg_transactions(raw)), _BUILD
        )
        num_failures, failed_model = failures.count(), "stg_transactions"
        if not num_failures:
            drafts, batch = self._draft_models(raw, _init_star_versions(screen, STOP))
            failures = self._log_tests(
                quality.relationship_report(batch.fct_transactions, batch.dimensions()),
                _BUILD,
            )
            num_failures, failed_model = failures.count(), "fct_transactions"
            if not num_failures:
                _publish_drafts(drafts)
        tables = {"mart_suspicious_activity": self.mart, "fct_transactions": self.fact}
        row_counts = {
            name: table.read().count()
            for name, table in tables.items()
            if table.exists()
        }

        def get_status(model: str) -> str:
            return (
                "built"
                if not num_failures
                else "failed" if model == failed_model else "skipped"
            )

        rows = [
            (
                model.name,
                get_status(model.name),
                num_failures,
                row_counts.get(model.name),
            )
            for model in fields(Star)
        ]
        return create_report_df(
            self.spark,
            rows,
            "model string, status string, failed_tests long, stored_rows long",
        )

    def build_with_quarantine(
        self, raw: DataFrame, screen: Screen = DEFAULT_SCREEN
    ) -> DataFrame:
        """Quarantine invalid rows and build a star schema that passes every test. Return each dataset's row count."""
        hourly = self._add(raw, _init_star_versions(screen, QUARANTINE))
        return _count_dataset_rows(
            self.quarantine.read(), self.open(raw).with_counts(hourly)
        )

    def load_feed(self, feed: DataFrame, through_hour: int) -> bool:
        """Load messages that arrived by ``through_hour`` into all models. Return False if they are already loaded.

        Invalid rows are handled with the build's defect policy. Loads are append-only, including for dimensions, so
        they cannot make existing rows fail a test. The tests therefore read only the new batch.
        """
        base = self.published()
        load = Load(FEED_SOURCE, through_hour)
        if not base.mart.number:
            raise FileNotFoundError(f"no mart has been published at {self.mart.path}")
        if base.fact.holds(load):
            return False
        messages = deduplicate_messages(
            filter_unloaded_messages(feed, base.fact, through_hour)
        )
        self._add(messages.select(RAW_TRANSACTIONS.names), base, load)
        return True

    def _add(
        self, transactions: DataFrame, base: StarVersions, load: Load | None = None
    ) -> DataFrame:
        """Write, audit and publish the transactions of an incremental load, or of the raw table if ``load`` is None.

        Return the ``hourly_counts`` of the accepted transactions.
        """
        defect_policy = base.mart.notes["on_defects"]
        load_name = f"feed through hour {load.position}" if load else _BUILD
        drafts, metadata = {}, {}
        if defect_policy == QUARANTINE:
            if load:
                # Materialize first, or each side of the split would rescan and shuffle the feed to deduplicate it.
                transactions = self.incoming.replace(transactions)
            transactions, invalid_rows = quality.split_by_staging_tests(transactions)
            quarantined = limit_scan_partitions(invalid_rows).withColumn(
                "load", F.lit(load_name)
            )
            drafts[self.quarantine] = self.quarantine.draft(
                quarantined, base.quarantine, load
            )
            metadata["quarantine_version"] = drafts[self.quarantine].number
        if load:
            drafts[self.arrivals] = self.arrivals.draft(
                transactions, base.arrivals, load
            )
            metadata["arrivals_version"] = drafts[self.arrivals].number
            transactions = self.arrivals.read(drafts[self.arrivals].newest_write())
        model_drafts, batch = self._draft_models(transactions, base, load, metadata)
        hourly = self.hourly_counts.replace(
            star.hourly_counts(batch.stg_transactions, *quality.defect_counts())
        )
        failures = self._log_tests(batch.test_report(hourly), load_name)
        if defect_policy != REPORT:
            _require_tests_passed(failures)
        _publish_drafts(drafts | model_drafts)
        return hourly

    def _draft_models(
        self,
        raw: DataFrame,
        base: StarVersions,
        load: Load | None = None,
        metadata: dict[str, int] | None = None,
    ) -> tuple[dict[Table, Version], Star]:
        """Write unpublished mart and fact versions. Return them with a star schema over only the batch just written."""
        screen = Screen(**base.mart.notes["screen"])
        mart = self.mart.draft(
            scoring.score_payments(raw, screen), base.mart, load, metadata
        )
        scored = self.mart.read(mart.newest_write())
        fact_metadata = mart.notes | {"mart_version": mart.number}
        fact = self.fact.draft(
            star.fct_transactions(scored), base.fact, load, fact_metadata
        )
        return {self.mart: mart, self.fact: fact}, Star.around(
            raw, scored, self.fact.read(fact.newest_write())
        )

    def _log_tests(self, report: DataFrame, load_name: str) -> DataFrame:
        """Append a report to the test log and return its failed tests."""
        log_version = self.test_log.draft(
            report.withColumn("load", F.lit(load_name)), self.test_log.version()
        )
        self.test_log.publish(log_version)
        return self.test_log.read(log_version.newest_write()).filter("NOT passed")


def _init_star_versions(screen: Screen, defect_policy: str) -> StarVersions:
    """Return empty table versions that carry only the build settings."""
    return StarVersions(
        mart=Version(notes={"screen": asdict(screen), "on_defects": defect_policy})
    )


def _publish_drafts(drafts: dict[Table, Version]) -> None:
    for table, draft in drafts.items():
        table.publish(draft)


def _require_tests_passed(report: DataFrame) -> None:
    if failures := report.filter("NOT passed").collect():
        errors = [
            f"{row.test} of {row.model}.{row.column_name} ({row.failures} rows)"
            for row in failures
        ]
        raise quality.DataQualityError(f"failed tests: {', '.join(errors)}")


def _count_dataset_rows(quarantine: DataFrame, star_schema: Star) -> DataFrame:
    """Return row counts per dataset in dependency order, reusing the type dimension for staging and feature counts."""
    datasets = {"quarantine": quarantine, **star_schema.models()}
    in_scope = F.col("transaction_type").isin(*FRAUD_TYPES)
    totals = star_schema.dim_transaction_types.agg(
        F.expr("coalesce(sum(total_transactions), 0) AS stg_transactions"),
        total_where(in_scope, "total_transactions").alias("int_transactions_features"),
        F.count("*").alias("dim_transaction_types"),
    )
    other_counts = [
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in datasets.items()
        if name not in totals.columns
    ]
    counts = reduce(
        DataFrame.unionByName,
        other_counts,
        totals.unpivot([], totals.columns, "dataset", "row_count"),
    )
    sort_key = F.array_position(F.lit(list(datasets)), F.col("dataset"))
    return counts.coalesce(1).sortWithinPartitions(
        sort_key
    )  # Always eight rows, so one partition is safe


def build_fact_and_dimensions(
    raw: DataFrame, target: str, screen: Screen = DEFAULT_SCREEN
) -> Star:
    """Run a lightweight build for reporting that materializes only the fact table and keeps the mart as a view."""
    mart = scoring.score_payments(raw, screen)
    fact = Warehouse(raw.sparkSession, target).fact.replace(
        star.fct_transactions(mart), {"screen": asdict(screen)}
    )
    return Star.around(raw, mart, fact).publish()


def build_and_check(
    spark: SparkSession,
    source: str,
    target: str,
    large_amount: float = DEFAULT_SCREEN.large_amount,
    threshold: int = DEFAULT_SCREEN.threshold,
    format: str = "parquet",
    resume: bool = False,
) -> DataFrame:
    """Build the star schema from ``source``, then store and return the report of its eight tests.

    Failed tests do not stop the build, and each build overwrites the previous one. With ``resume``, models already
    materialized from the same source and settings are reused, so an interrupted build continues where it left off.
    """
    *_, report = iter_build_steps(
        spark, source, target, Screen(large_amount, threshold), format, resume
    )
    return report


def iter_build_steps(
    spark: SparkSession,
    source: str,
    target: str,
    screen: Screen = DEFAULT_SCREEN,
    format: str = "parquet",
    resume: bool = False,
) -> Iterator[DataFrame]:
    """Run the build step by step, yielding the mart, the fact table and the test report as each is stored.

    File sources are cheap to fingerprint, so this is done on every build. Catalog tables require a scan, so they
    are fingerprinted only with ``resume``.
    """
    source_state = (
        fingerprint(spark, source, format) if resume or format != "table" else None
    )
    warehouse = Warehouse(spark, target)
    raw = scan_transactions(spark, source, format)
    yield warehouse.store_mart(raw, screen, source_state, resume)
    yield warehouse.store_fact()
    yield warehouse.store_test_report(warehouse.open(raw))


def compute_control_totals(raw: DataFrame, star_schema: Star) -> DataFrame:
    """Compute each layer's transaction count, fraud count and total amount for reconciliation with the source.

    The account dimension's amounts are summed unrounded, so that layers reconcile exactly at any data volume.
    """

    def aggregate_layer(
        layer: str, txn_count: Column, fraud_col: str, total_amount: Column
    ) -> DataFrame:
        return layers[layer].agg(
            F.lit(layer).alias("layer"),
            F.coalesce(txn_count, F.lit(0)).alias("txns"),
            F.sum(fraud_col).alias("frauds"),
            total_amount.cast("double").alias("total_amount"),
        )

    accounts = star.dim_accounts(
        star_schema.mart_suspicious_activity,
        money_parts("total_amount_sent").alias("sent"),
    )
    layers = {"raw_transactions": raw, **star_schema.models(), "dim_accounts": accounts}
    txn_grain_models = [
        name for name in star_schema.models() if not name.startswith("dim_")
    ]
    layer_totals = [
        aggregate_layer(
            "raw_transactions", F.count("*"), "isFraud", money_sum("amount")
        ),
        *[
            aggregate_layer(name, F.count("*"), "is_fraud", money_sum("amount"))
            for name in txn_grain_models
        ],
        aggregate_layer(
            "dim_accounts",
            F.sum("total_transactions"),
            "fraud_transactions",
            sum_of_parts("sent"),
        ),
        aggregate_layer(
            "dim_transaction_types",
            F.sum("total_transactions"),
            "fraud_transactions",
            F.lit(None),
        ),
    ]
    raw_txn_count = F.max(F.expr("if(layer = 'raw_transactions', txns, NULL)")).over(
        Window.partitionBy()
    )
    return reduce(DataFrame.unionByName, layer_totals).withColumn(
        "out_of_scope", raw_txn_count - F.col("txns")
    )
