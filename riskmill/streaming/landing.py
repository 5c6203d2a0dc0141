"""Streaming ingestion of payment files into the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators import parsing
from riskmill.plans.landing import LandingZone
from riskmill.sinks.table import Load
from riskmill.streaming.job import StreamJob


class FileLanding(StreamJob):
    """Append each new file's payments to the raw table, quarantine malformed lines and log the outcome.

    Consumes the output of ``sources.deliveries.stream_lines``. Payment rows are never shuffled.
    The main output table is the load log, with one row per file.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.zone = LandingZone(spark, target)
        self.table = self.zone.log

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def store(self, batch_df: DataFrame, load: Load) -> None:
        classified_df = parsing.classify_lines(batch_df)
        self.zone.raw.append(parsing.parse_payments(classified_df), load)
        self.zone.quarantine.append(parsing.quarantined_lines(classified_df), load)
        # Write the log last so that it only lists fully ingested files.
        self.zone.log.append(parsing.load_log(classified_df).coalesce(1), load)
