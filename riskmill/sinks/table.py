"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Spark writes each change to a new directory. The change is then committed by adding a small version
manifest that lists the table's current data directories and the loads they contain::

    <table>/_data/write=3-5f2c.../part-*.parquet
    <table>/_versions/0000000003.json

If a job stops before committing, the previous version stays current. Replayed loads are detected from the
manifest. Spark's file discovery skips ``_data``, so reading ``<table>`` as plain Parquet fails instead of
mixing versions. This module never deletes data: ``superseded`` lists the directories that a retention policy
may expire. A table supports one writer at a time; a concurrent writer fails when it tries to publish.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskmill.sinks.files import HadoopPath, write_parquet

# At this many data directories, an incremental load compacts the newest, small ones into one.
MAX_FOLDERS = 32
# A keyed table is compacted once its pending loads reach this fraction of its base size.
FOLD_SHARE = 0.25

_SIGNPOST = "This folder holds several versions of a table. Read it with riskmill.sinks.table.Table, or by its name.\n"


@dataclass(frozen=True)
class Load:
    """A unit of input to commit exactly once, identified by its source and its offset in that source."""

    source: str
    position: int = 0


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents the table before its first write.

    ``folders`` maps each data directory to its size in bytes, in write order. ``pending`` is the number
    of delta directories in a keyed table that have not yet been merged into its base data.
    """

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, int] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    pending: int = 0

    def holds(self, load: Load) -> bool:
        """Return whether this version already contains the load."""
        return load.source in self.loads and load.position <= self.loads[load.source]

    def part(self, folder_slice: slice) -> Version:
        """Return a copy of this version restricted to a slice of its data directories."""
        return replace(self, folders=dict(list(self.folders.items())[folder_slice]))

    def newest_write(self) -> Version:
        """Return a copy of this version restricted to its latest data directory."""
        return self.part(slice(-1, None))


class Table:
    """A versioned table at ``path``, partitioned by the ``partition_by`` columns.

    If ``schema`` is given, reading before the first write returns an empty DataFrame instead of raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.data_path = f"{self.path}/_data"
        self.partition_by = tuple(partition_by)
        self.schema = schema

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the current version by default."""
        if number is None:
            number = self._newest_number()
        return (
            Version(**json.loads(self._record(number).read_text()))
            if number
            else Version()
        )

    def published(self) -> Version:
        """Return the current version, raising ``FileNotFoundError`` if none has been published."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return version

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._record(1).exists()

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the table, by default the current version. Later writes do not affect the result."""
        version = version or (self.version() if self.schema else self.published())
        if not version.number:
            return self._scan(StructType.fromDDL(self.schema), [])
        return (
            self._with_pending_loads(version)
            if version.pending
            else self.stored_rows(version)
        )

    def stored_rows(self, version: Version) -> DataFrame:
        """Read the data files without merging pending loads. A keyed table may return multiple rows per key."""
        return self._scan(StructType.fromJson(version.schema), list(version.folders))

    def replace(
        self,
        rows: DataFrame,
        notes: dict[str, Any] | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data.

        ``audit`` validates the staged rows before they are visible to readers. If it raises, nothing is published.
        """
        draft = self.draft(rows, notes=notes)
        staged_df = self.read(draft)
        if audit:
            audit(staged_df)
        self.publish(draft)
        return staged_df

    def append(self, rows: DataFrame, load: Load) -> bool:
        """Append a load without rewriting the bulk of the table. Return False if it was already committed."""
        base = self.version()
        if base.holds(load):
            return False
        self._succeed(base, self.draft(rows, base, load))
        return True

    def draft(
        self,
        rows: DataFrame,
        base: Version = Version(),
        load: Load | None = None,
        notes: dict[str, Any] | None = None,
    ) -> Version:
        """Stage ``rows`` on top of ``base`` and return the next version, which is not yet visible to readers."""
        if (
            base.number
            and rows.schema.simpleString()
            != StructType.fromJson(base.schema).simpleString()
        ):
            raise ValueError(
                f"{rows.schema.simpleString()} is not the schema of {self.path}"
            )
        number = self._newest_number() + 1
        folders = self._fewer_folders(base, number) | self._write(rows, number)
        loads = base.loads | ({load.source: load.position} if load else {})
        return Version(
            number, rows.schema.jsonValue(), folders, loads, base.notes | (notes or {})
        )

    def publish(self, draft: Version) -> None:
        """Commit a draft as the current version. Raise if another version was published since the draft was started."""
        readme_path = HadoopPath(self.spark, f"{self.path}/README.txt")
        if draft.number == 1 and not readme_path.exists():
            readme_path.create_text(_SIGNPOST)
        self._record(draft.number).create_text(json.dumps(asdict(draft)))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite or add only the top-level partitions present in ``rows`` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        base = self.version()
        draft = self.draft(rows, base)
        latest_by_partition = {
            posixpath.basename(folder): folder for folder in draft.folders
        }
        self._succeed(
            base,
            replace(
                draft,
                folders={
                    folder: draft.folders[folder]
                    for folder in latest_by_partition.values()
                },
            ),
        )

    def compact(self) -> None:
        """Compact the whole table into a few well-sized files."""
        base = self.version()
        rows = self.read(base).hint("rebalance", *self.partition_by)
        self._succeed(base, self.draft(rows, replace(base, folders={})))

    def superseded(self) -> list[str]:
        """List the directories from old or aborted writes that the current version does not reference."""
        current = self.version()
        referenced_dirs = {folder.split("/")[0] for folder in current.folders}
        return [
            f"{self.data_path}/{name}"
            for name in HadoopPath(self.spark, self.data_path).names("write=*")
            if name not in referenced_dirs
            and int(name.removeprefix("write=").split("-")[0]) <= current.number
        ]

    def _succeed(self, base: Version, draft: Version) -> None:
        """Commit a draft as the direct successor of ``base``, failing if there was a concurrent commit."""
        self.publish(replace(draft, number=base.number + 1))

    def _with_pending_loads(self, version: Version) -> DataFrame:
        raise ValueError(
            f"{self.path} has {version.pending} unmerged loads; read it through the job that keeps it"
        )

    def _fewer_folders(self, version: Version, number: int) -> dict[str, int]:
        """Compact a directory with newer ones that together at least match its size, to limit write amplification."""
        sizes = list(version.folders.values())
        if self.partition_by or len(sizes) < MAX_FOLDERS:
            return version.folders
        split_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compaction_df = self.stored_rows(version.part(slice(split_index, None)))
        return version.part(slice(split_index)).folders | self._write(
            compaction_df.hint("rebalance"), number
        )

    def _write(self, rows: DataFrame, number: int) -> dict[str, int]:
        dir_name = f"write={number}-{uuid.uuid4().hex}"
        output_dir = HadoopPath(self.spark, f"{self.data_path}/{dir_name}")
        write_parquet(rows, output_dir.path, self.partition_by)
        if not self.partition_by:
            return {dir_name: output_dir.size()}
        partitions = [
            f"{dir_name}/{partition}"
            for partition in output_dir.names(f"{self.partition_by[0]}=*")
        ]
        return {
            folder: HadoopPath(self.spark, f"{self.data_path}/{folder}").size()
            for folder in partitions
        }

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if any(
            posixpath.basename(folder).split("=")[0] in schema.names
            for folder in folders
            if "/" in folder
        ):
            reader = reader.option("basePath", self.data_path)
        return reader.parquet(
            *[f"{self.data_path}/{folder}" for folder in folders]
        ).select(schema.names)

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search. Numbers are contiguous, so no listing is needed."""
        upper_bound = 1
        while self._record(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda number: not self._record(number).exists(),
        )

    def _record(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_versions/{number:010d}.json")


class KeyedTable(Table):
    """A table with one row per key, updated by upserts.

    ``combine`` reduces rows to one per key and preserves the schema. Loads are appended as deltas and
    merged on read until they reach ``fold_share`` of the base size, so write cost scales with the loads
    rather than the table. With 0, every merge rewrites the table (copy-on-write) and reads need no merging.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        fold_share: float = FOLD_SHARE,
        schema: str | None = None,
    ):
        super().__init__(spark, path, schema=schema)
        self.combine = combine
        self.fold_share = fold_share

    def merge(self, updates_df: DataFrame, load: Load) -> bool:
        """Upsert a load that has one row per key. Return False if it was already committed."""
        base = self.version()
        if base.holds(load):
            return False
        if self.fold_share or not (base.number or self.schema):
            draft = self.draft(updates_df, base, load)
            first_dir, (base_size, *delta_sizes) = (
                next(iter(draft.folders)),
                draft.folders.values(),
            )
            if not delta_sizes or (
                first_dir in base.folders
                and sum(delta_sizes) < self.fold_share * base_size
            ):
                self._succeed(base, replace(draft, pending=len(delta_sizes)))
                return True
            updates_df = self.stored_rows(draft.newest_write())
        # Start the union from the stored rows, even if empty, so the merge runs in the table's session. A stateful
        # stream's session has adaptive query execution disabled and would build a hash table per shuffle partition.
        existing_df = self.stored_rows(base) if base.number else self.read(base)
        merged_df = self.combine(existing_df.unionByName(updates_df))
        self._succeed(base, self.draft(merged_df, replace(base, folders={}), load))
        return True

    def _with_pending_loads(self, version: Version) -> DataFrame:
        return self.combine(self.stored_rows(version))


def publish_table(
    rows: DataFrame, target: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite the table at ``target`` and return the written data."""
    return Table(rows.sparkSession, target, partition_by).replace(rows)


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Register the rows as a temporary view without materializing them."""
    rows.createOrReplaceTempView(name)
    return rows
