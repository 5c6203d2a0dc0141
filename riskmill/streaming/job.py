"""Base class for streaming jobs, providing state store configuration and exactly-once micro-batch writes."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskmill.operators.skew import PARTITIONS_SETTING, get_shuffle_partitions
from riskmill.sinks.table import Load, Table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Default to RocksDB, which spills to disk, unless the session configures its own provider. These settings
# upload only each batch's changelog, skip the read before each write, and use one store per join instead of four.
STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Small batches are coalesced to avoid writing one tiny file per state partition.
_ROWS_PER_WRITER = 100_000

_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that writes its micro-batches to tables under ``target``.

    Spark may replay a batch after a failure. Each table records its last committed batch and skips
    replays independently, so writes are idempotent even if the job fails between two table commits.
    """

    output_mode = "append"
    table: Table

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query plan from the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, load: Load) -> None:
        """Write one micro-batch of the query's output."""

    def read(self) -> DataFrame:
        """Read the current contents of the job's main output table."""
        return self.table.read()

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. "1 minute"). If omitted, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        plan = self.transform(*streams)
        writer = plan.writeStream.outputMode(self.output_mode).trigger(**trigger)
        with _temporary_state_store_conf(plan):
            return writer.foreachBatch(self._deliver).start(
                checkpointLocation=f"{self.target}/_checkpoint"
            )

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # count() evaluates the whole batch, which commits its state even if no table consumes the rows.
            if row_count := batch_df.count():
                self.store(
                    batch_df.coalesce(math.ceil(row_count / _ROWS_PER_WRITER)),
                    Load("stream", batch_id),
                )
        finally:
            batch_df.unpersist()


@contextmanager
def _temporary_state_store_conf(plan: DataFrame) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    conf = plan.sparkSession.conf
    with _QUERY_START_LOCK:
        state_store_conf = (
            {} if conf.get(_STATE_STORE_PROVIDER_KEY, None) else STATE_STORE_CONF
        )
        defaults = state_store_conf | {
            PARTITIONS_SETTING: str(get_shuffle_partitions(plan))
        }
        missing_keys = [key for key in defaults if conf.get(key, None) is None]
        for key in missing_keys:
            conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in missing_keys:
                conf.unset(key)
