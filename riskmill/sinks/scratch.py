"""Scratch space in the cluster's shared checkpoint directory.

Iterative jobs materialize each iteration here. This truncates lineage, so losing an executor reruns tasks
from one iteration rather than the whole job, and gives the optimizer accurate sizes for planning the next one.
"""

import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskmill.sinks.files import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskmill-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table, with the row count and aggregate metrics observed during its write."""

    rows: DataFrame
    count: int
    totals: dict[str, Any]
    path: str


class ScratchSpace:
    """Manage the intermediate tables of a single job run."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._folder = make_scratch_path(spark, prefix)
        self._written: list[str] = []

    def save(self, rows: DataFrame, **aggregates: Column) -> MaterializedTable:
        """Materialize the rows to Parquet and read them back, computing ``aggregates`` in the same pass as the write."""
        path = f"{self._folder}/{len(self._written)}"
        self._written.append(path)
        observation = Observation()
        metric_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        write_parquet(
            rows.observe(observation, F.count("*").alias("count"), *metric_exprs), path
        )
        metrics = dict(observation.get)
        return MaterializedTable(
            self.spark.read.schema(rows.schema).parquet(path),
            metrics.pop("count"),
            metrics,
            path,
        )

    def discard(self, table: MaterializedTable) -> None:
        """Delete an intermediate table written by this run."""
        if table.path not in self._written:
            raise ValueError(f"{table.path} was not written by this run")
        self._remove(table.path)

    def keep_only(self, *tables: MaterializedTable) -> None:
        """Delete every table written by this run except ``tables``."""
        for path in set(self._written) - {table.path for table in tables}:
            self._remove(path)

    def advance(
        self, previous: MaterializedTable | None, rows: DataFrame, **aggregates: Column
    ) -> MaterializedTable:
        """Materialize the next iteration and delete the previous one, if any."""
        table = self.save(rows, **aggregates)
        if previous:
            self.discard(previous)
        return table

    def _remove(self, path: str) -> None:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
