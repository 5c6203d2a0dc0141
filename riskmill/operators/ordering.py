"""Exact, skew-resistant window operations for groups that are too large for one task.

A window sorts each group in a single task. Here a group is range-partitioned into slices by its
sort order, each slice is sorted independently, and one summary row per slice carries the result across
slice boundaries. Boundaries derive from the values, so they are deterministic across retries, and their number does
not grow with the row count. The sample that detects hot keys also detects hot slices to subdivide.

Range partitioning cannot separate identical rows. Where they may be heavily duplicated, they are first
aggregated into one row with a count; this module calls these weighted rows ``cells``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.operators.skew import HotKeys, skew_join, get_shuffle_partitions
from riskmill.sinks.scratch import ScratchSpace

# Log-scale bands per factor of e in the last order column. The values of a fine band lie within 1.6% of each
# other; coarse bands are sufficient when an earlier order column has already partitioned the group.
_FINE_BANDS, _COARSE_BANDS = 64, 4
_FINEST_BANDS = 2**16
# Maximum number of copies of one row that a single task generates at a time.
_COPIES_PER_CHUNK = 100_000

# The hash is redundant in the key, but lets a sort distinguish slices without comparing structs.
_SLICE = ["_slice_hash", "_slice"]


def _band(order_by: Sequence[str], resolution: int | None = None) -> Column:
    value = F.col(order_by[-1])
    resolution = resolution or (_COARSE_BANDS if order_by[:-1] else _FINE_BANDS)
    return F.coalesce(
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution), F.lit(-(2**63))
    )


def _with_slice_keys(
    cells: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    hot_slices: HotKeys = HotKeys(),
) -> DataFrame:
    """Add the slice key columns. Both are non-null, so a plain equi-join can reuse the window's shuffle.

    The ``hot_slices`` are subdivided into bands that are thousands of times narrower.
    """
    columns = [*group, *order_by[:-1], "_band"]
    sub_bands = (
        [
            F.when(hot_slices.contain(columns), _band(order_by, _FINEST_BANDS))
            .otherwise(0)
            .alias("_cut")
        ]
        if hot_slices
        else []
    )
    keyed = cells.withColumn("_band", _band(order_by)).withColumn(
        "_slice", F.struct(*columns, *sub_bands)
    )
    return keyed.drop("_band").withColumn("_slice_hash", F.xxhash64("_slice"))


def _join_slice_summaries(sliced: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each cell to its slice's summary row.

    The partition count is explicit, because one group's rows compress so well that Spark would coalesce the partitions.
    """
    return sliced.repartition(get_shuffle_partitions(sliced), *_SLICE).join(
        summaries, _SLICE
    )


def with_running_totals(
    cells: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    totals: dict[str, str],
    overall: dict[str, str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add a running sum within the group, including the current cell, for each ``name: column`` in ``totals``.

    ``overall`` adds whole-group sums using the same mapping format. The last ``order_by`` column must be
    numeric. Nulls sort first when ascending and last when descending.
    """
    overall = overall or {}
    direction = F.desc if descending else F.asc
    sliced = _with_slice_keys(cells, group, order_by)
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy(direction("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*_SLICE)
        .orderBy(direction(order_by[-1]))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summaries = (
        sliced.groupBy(*_SLICE, *group)
        .agg(
            *[F.sum(column).alias(name) for name, column in (totals | overall).items()]
        )
        .select(
            *_SLICE,
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in totals
            ],
            *[F.sum(name).over(group_window).alias(name) for name in overall],
        )
    )
    return (
        _join_slice_summaries(sliced, summaries)
        .withColumns(
            {
                name: F.col(name) + F.sum(column).over(running_window)
                for name, column in totals.items()
            }
        )
        .drop(*_SLICE)
    )


def repeat_rows(cells: DataFrame, copies: str, copy_number_col: str) -> DataFrame:
    """Explode each cell into ``copies`` rows, numbered from 1. Large counts are distributed across tasks."""
    chunk_starts = F.sequence(F.lit(1), F.col(copies), F.lit(_COPIES_PER_CHUNK))
    chunks = cells.withColumn("_first", F.explode(chunk_starts))
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (_COPIES_PER_CHUNK - 1), copies)
    )
    return (
        chunks.repartition(get_shuffle_partitions(cells), *chunks.columns)
        .withColumn(copy_number_col, F.explode(copy_numbers))
        .drop("_first")
    )


class _SkewSplit:
    """A DataFrame split into ``ordinary`` rows for non-skewed keys and sliced ``cells`` for any hot keys.

    The cells are scanned once, because their slice summaries reuse the same shuffle as the cells themselves.
    """

    def __init__(self, rows: DataFrame, key: str, order_by: Sequence[str]):
        slice_key = [key, *order_by[:-1], "_band"]
        banded = rows.withColumn("_band", _band(order_by))
        self.busy, hot_slices, self._floods = HotKeys.find_each(
            banded, [key], slice_key, rows.columns
        )
        is_hot_key = self.busy.contain([key])
        self.ordinary = rows.filter(~is_hot_key)
        if self._floods:
            cells = (
                rows.filter(is_hot_key)
                .groupBy(*rows.columns)
                .agg(F.count("*").alias("_copies"))
            )
        else:
            cells = rows.filter(is_hot_key).withColumn("_copies", F.lit(1))
        self.cells = _with_slice_keys(cells, [key], order_by, hot_slices).repartition(
            get_shuffle_partitions(rows), *_SLICE
        )

    def as_rows(self, cells: DataFrame) -> DataFrame:
        """Expand the cells back into individual rows, numbering duplicates in ``_copy``."""
        return (
            repeat_rows(cells, "_copies", "_copy")
            if self._floods
            else cells.withColumn("_copy", F.lit(1))
        )


def number_rows(
    rows: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Return ``key``, ``order_by`` and a 1-based row number within each key, ascending with nulls first."""
    split = _SkewSplit(rows.select(key, *order_by), key, order_by)
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("long")
    )
    non_skewed = split.ordinary.withColumn(output_col, row_number)
    if not split.busy:
        return non_skewed
    running_window = (
        Window.partitionBy(*_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_counts = split.cells.withColumn(
        "_through", F.sum("_copies").over(running_window)
    )
    slice_offset = F.sum("_rows").over(
        Window.partitionBy(key).orderBy("_slice")
    ) - F.col("_rows")
    slice_sizes = running_counts.groupBy(*_SLICE, key).agg(
        F.max("_through").alias("_rows")
    )
    with_offsets = running_counts.join(
        slice_sizes.select(*_SLICE, slice_offset.alias("_earlier")), _SLICE
    )
    row_number = F.expr("_earlier + _through - _copies + _copy")
    return non_skewed.unionByName(
        split.as_rows(with_offsets).select(key, *order_by, row_number.alias(output_col))
    )


def with_previous_row(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    tie_breakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return ``key``, the sort columns, and a struct of the previous row's sort columns (null for a key's first row).

    Rows are sorted ascending by ``order_by``, whose last column must be numeric, then by ``tie_breakers``.
    """
    sort_cols = [*order_by, *tie_breakers]
    current_row = F.struct(*sort_cols)
    split = _SkewSplit(rows.select(key, *sort_cols), key, order_by)
    non_skewed = split.ordinary.withColumn(
        output_col, F.lag(current_row).over(Window.partitionBy(key).orderBy(*sort_cols))
    )
    if not split.busy:
        return non_skewed
    summaries = (
        split.cells.groupBy(*_SLICE, key)
        .agg(
            F.max(F.struct(*sort_cols, "_copies")).dropFields("_copies").alias("_last")
        )
        .select(
            *_SLICE,
            F.lag("_last")
            .over(Window.partitionBy(key).orderBy("_slice"))
            .alias("_carried"),
        )
    )
    previous_cell = F.coalesce(
        F.lag(current_row).over(Window.partitionBy(*_SLICE).orderBy(*sort_cols)),
        "_carried",
    )
    lagged = split.cells.join(summaries, _SLICE).select(
        key, *sort_cols, "_copies", previous_cell.alias(output_col)
    )
    previous_row = F.when(F.col("_copy") == 1, F.col(output_col)).otherwise(current_row)
    return non_skewed.unionByName(
        split.as_rows(lagged).select(key, *sort_cols, previous_row.alias(output_col))
    )


@dataclass(frozen=True)
class TrailingAggregate:
    """An aggregate (``combine``: sum, min or max) of ``value`` from ``start`` to ``end``, relative to a row's time."""

    combine: Callable[[Column | str], Column]
    value: Column
    start: int = Window.unboundedPreceding
    end: int = Window.currentRow


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: dict[str, TrailingAggregate],
) -> DataFrame:
    """Add range-window aggregates to every row, partitioned by key and ordered by integer time step.

    Non-skewed keys need one shuffle and a window. Hot keys are pre-aggregated to one row per time step,
    which bounds the window size by the time span regardless of row count, and then joined back.
    Keys and times must not be null.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)

    def apply_windows(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: agg.combine(name).over(window.rangeBetween(agg.start, agg.end))
                for name, agg in aggregates.items()
            }
        )

    hot_keys, hot_steps = HotKeys.find_each(rows, keys, [*keys, time_col])
    is_hot_key = hot_keys.contain(keys)
    non_skewed = apply_windows(
        rows.filter(~is_hot_key).withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
    )
    if not hot_keys:
        return non_skewed
    skewed = rows.filter(is_hot_key)
    by_step = skewed.groupBy(*keys, time_col).agg(
        *[agg.combine(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    # Materialize the per-step totals so their size is known. If small, Spark broadcasts them and avoids shuffling the rows.
    totals = ScratchSpace(rows.sparkSession, "busy-steps").save(apply_windows(by_step))
    return non_skewed.unionByName(
        skew_join(skewed, totals.rows, [*keys, time_col], busy=hot_steps)
    )
