"""Test data builders and assertion helpers. All accounts and payments here are synthetic."""

import math
from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from riskmill.sinks.files import HadoopPath
from riskmill.sources import schemas

TABLE_SCHEMAS = {
    "raw_transactions": schemas.RAW_TRANSACTIONS,
    "transaction_feed": schemas.TRANSACTION_FEED,
    "label_reviews": schemas.LABEL_REVIEWS,
    "landing_lines": schemas.LANDING_LINES,
    "web_sessions": schemas.WEB_SESSIONS,
}

BOUNDARY_PAYMENTS = [
    dict(zip(schemas.RAW_TRANSACTIONS.names, (*values, 0)))
    for values in [
        (1, "TRANSFER", 200000, "C1", 200000, 0, "C9", 0, 0, 1),
        (24, "CASH_OUT", 199999.5, "C1", 199999.5, 0, "C9", 100, 200099.5, 1),
        (25, "CASH_OUT", 250000, "C2", 0, 0, "C8", 50, 250050, 0),
        (25, "TRANSFER", 9000, "M3", 30000, 21000, "C8", 0, 9000, 0),
        (25, "TRANSFER", 10000, "M3", 21000, 11000, "C8", 9000, 19000, 0),
        (48, "TRANSFER", 10000.5, "M3", 11000, 999.5, "C7", 0, 0, 0),
        (743, "TRANSFER", 0, "c4", 0, 0, "C7", 0, 0, 0),
        (743, "CASH_OUT", 300000, "C5", None, None, "C7", None, None, 0),
        (2, "PAYMENT", 500000, "C6", 500000, 0, "M1", 0, 0, 0),
        (3, "CASH_IN", 9500, "C6", 0, 9500, "C7", 9500, 0, 0),
        (3, "DEBIT", 10, "C7", 20, 10, "C8", 0, 10, 0),
        (3, "DEBIT", 10, "C7", 20, 10, "C8", 0, 10, 0),
    ]
]

# Field overrides that make the default payment trigger two rules.
SUSPICIOUS_OVERRIDES = {"newbalanceOrig": 0, "oldbalanceDest": 0, "newbalanceDest": 0}


def make_payment(**overrides):
    """Build a payment, overriding or adding fields. Defaults to a transfer that reconciles and triggers no rules."""
    defaults = (1, "TRANSFER", 100, "C1", 500, 400, "C2", 50, 150, 0, 0)
    return dict(zip(schemas.RAW_TRANSACTIONS.names, defaults)) | overrides


def make_message(message_id, arrival_hour=744, **overrides):
    return make_payment(
        message_id=message_id,
        arrival_hour=arrival_hour,
        **({"step": arrival_hour} | overrides),
    )


def review(review_id, message_id, review_hour, verdict):
    return {
        "review_id": review_id,
        "message_id": message_id,
        "review_hour": review_hour,
        "verdict": verdict,
    }


def make_arrow_table(records, schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, records, schema):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_raw_df(spark, payments):
    return make_df(spark, payments, schemas.RAW_TRANSACTIONS)


def make_feed_df(spark, messages):
    return make_df(spark, messages, schemas.TRANSACTION_FEED)


def write_parquet(path, records, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)
    return str(path)


def write_data_folder(data_dir, **records_by_table):
    """Write one Parquet file per table and return the directory path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            data_dir / f"{name}.parquet", records_by_table.get(name, []), schema
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def rows(result, *columns):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def bag(result, *columns):
    """Collect a DataFrame's rows as a multiset."""
    return Counter(rows(result, *columns))


def assert_same_rows(actual, expected):
    """Assert that values, types and duplicate counts match, ignoring row order. Doubles use a relative tolerance."""

    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    def values_match(left, right):
        is_close = (
            isinstance(left, float)
            and isinstance(right, float)
            and math.isclose(left, right, rel_tol=1e-9)
        )
        return is_close or (type(left) is type(right) and left == right)

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"


def get_physical_plan(result):
    """Return a DataFrame's formatted physical plan as a string."""
    execution = result._jdf.queryExecution()
    return result.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_parquet_mtimes(directory):
    """Map each Parquet file under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def count_file_scans(result):
    """Execute a DataFrame and count the Parquet scans in its final physical plan."""
    result.collect()
    return (
        get_physical_plan(result).split("== Initial Plan ==")[0].count("Scan parquet")
    )


def counting_reads(source):
    """Return a pass-through DataFrame and an accumulator of rows read, including repeated reads."""
    rows_read = source.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return source.mapInArrow(count_rows, source.schema), rows_read


@contextmanager
def stopping_before_publishing(table):
    """Inject and expect a failure after a job writes this table's data but before it commits."""
    original_create_text = HadoopPath.create_text

    def create_text_or_fail(location, text):
        if location.path.startswith(table.path):
            raise InterruptedError
        original_create_text(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "create_text", create_text_or_fail)
        yield
