"""Window operations over ordered series, including series too large for a single task.

``Window.partitionBy(point)`` sends all of a point's rows to one task, and a zone that is fetched
repeatedly can account for a third of the table. ``OrderedSeries`` handles this skew by salting on
sort position: it splits the series into consecutive blocks of roughly equal size, even within a
single timestamp. Windows are evaluated per block, and the small amount of state needed from
earlier blocks is carried forward. Results do not depend on the block boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    get,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    max_by,
    percentile,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattsite.functions.parsing import prevent_pushdown
from wattsite.operators.quantiles import group_quantiles
from wattsite.operators.staging import (
    broadcast_if_small,
    persisted,
    release_cache_shuffles,
    size_of,
    stage,
)
from wattsite.session import (
    PARTITION_ROWS,
    TASK_ROWS,
    get_shuffle_parallelism,
    get_setting,
)

BLOCK = "block"

_BLOCKS_PER_TASK = 8
_MAX_BLOCKS = 32_768
# A series is split only if it would fill at least this many blocks.
_MIN_BLOCKS_PER_SERIES = 4
# Sample size for the shortest series worth splitting, and the maximum sample size per block.
_SAMPLES_PER_SERIES = 128
_SAMPLES_PER_BLOCK = 32
# A task may hold the values of a series of up to this many times ``taskRows`` in memory.
_MEMORY_FACTOR = 20


@dataclass(frozen=True, eq=False)
class OrderedSeries:
    """Rows grouped into one series per value of ``keys``, each in ascending ``order``.

    If any series was split, ``is_long`` is a predicate matching its keys. The rows then have a
    ``block`` column, which increases along a split series and is null for unsplit series.
    ``fits_memory`` indicates whether the values of each unsplit series fit in one task's memory.
    ``partitions`` is the estimated partition count at ``partitionRows`` rows per partition.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_long: Column | None = None
    fits_memory: bool = True
    is_cached: bool = False
    partitions: int = 1

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_source: DataFrame | None = None,
    ) -> OrderedSeries:
        """Detect long series in a single scan without a shuffle, and assign their block IDs.

        If given, ``sample_source`` is scanned instead. Its keys and order only need to match approximately.
        """
        series_hash = xxhash64(*keys).alias("series")
        sample = _PositionSample(
            rows if sample_source is None else sample_source, series_hash, order
        )
        unsplit = cls(
            rows,
            tuple(keys),
            tuple(order),
            fits_memory=sample.uncut_fit_memory,
            partitions=sample.partitions,
        )
        if not sample.long_series:
            return unsplit
        is_long = series_hash.isin(sample.long_series)
        with_blocks = _assign_blocks(
            rows, when(is_long, struct(series_hash, *order)), *sample.cuts()
        )
        return replace(unsplit, rows=with_blocks, is_long=is_long)

    @property
    def is_split(self) -> bool:
        return self.is_long is not None

    @property
    def was_cut(self) -> Column | None:
        """A predicate matching the rows of split series, or None if no series was split."""
        # The first predicate can be pushed down to a scan, and the second prunes cached batches.
        return self.is_long & isnotnull(BLOCK) if self.is_split else None

    @property
    def block_keys(self) -> tuple[str, ...]:
        """Partition keys that identify a group of rows small enough for one task."""
        return (*self.keys, BLOCK) if self.is_split else self.keys

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec within a block."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    @contextmanager
    def cached(self) -> Iterator[OrderedSeries]:
        """Repartition, sort and cache once for all windows and aggregations in the context, which is reentrant.

        Uses more than the session's shuffle partition count if needed to keep the rows per task bounded.
        """
        if self.is_cached:
            yield self
            return
        if self.partitions > int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            repartitioned = self.rows.repartition(self.partitions, *self.block_keys)
        else:
            repartitioned = self.rows.repartition(*self.block_keys)
        with persisted(
            repartitioned.sortWithinPartitions(*self.block_keys, *self.order)
        ) as rows:
            rows.count()
            if self.partitions > 1:
                release_cache_shuffles(rows)
            yield replace(self, rows=rows, is_cached=True)

    def with_rows(self, rows: DataFrame) -> OrderedSeries:
        """Return a copy with the rows replaced by the result of a filter, projection or lookup."""
        return replace(self, rows=rows)

    def divided_by(self, name: str, value: Column) -> OrderedSeries:
        """Add ``value`` as a partition key, for example to get a separate series per month."""
        return replace(
            self, rows=self.rows.withColumn(name, value), keys=(*self.keys, name)
        )

    def with_previous(self, **source_cols: str) -> OrderedSeries:
        """Add the last non-null value of each source column before the current row, under the given name."""
        preceding_window = self.window.rowsBetween(Window.unboundedPreceding, -1)
        previous = {
            name: last(source, True).over(preceding_window)
            for name, source in source_cols.items()
        }
        if not self.is_split:
            return self.with_rows(self.rows.withColumns(previous))
        sort_key = struct(*self.order)
        last_values = {
            name: max_by(source, when(isnotnull(source), sort_key))
            for name, source in source_cols.items()
        }
        rows = self._with_carry(last_values, lambda name: last(name, True))
        return self.with_rows(
            rows.withColumns(
                {name: coalesce(previous[name], name) for name in previous}
            )
        )

    def with_running_totals(self, values: Mapping[str, Column]) -> OrderedSeries:
        """Add the cumulative sum of each value within its series, including the current row, under the given name."""
        running_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        sums = {name: F.sum(value) for name, value in values.items()}
        if not self.is_split:
            return self.with_rows(
                self.rows.withColumns(
                    {name: sums[name].over(running_window) for name in sums}
                )
            )
        totals = {
            name: sums[name].over(running_window) + coalesce(name, lit(0))
            for name in sums
        }
        return self.with_rows(self._with_carry(sums, F.sum).withColumns(totals))

    def with_lookback(
        self, lookback: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> OrderedSeries:
        """Add window expressions that read at most ``lookback`` preceding rows."""
        if not self.is_split or not lookback:
            return self.with_rows(self.rows.withColumns(build_columns(self.window)))

        # The first rows of a block depend on earlier blocks. Compute their values with a
        # second window over only the first and last rows of each block.
        is_block_head = isnotnull(BLOCK) & (row_number().over(self.window) <= lookback)
        is_block_tail = lead(BLOCK, lookback).over(self.window).isNull()
        within_block = self.rows.withColumns(
            {"opens": is_block_head, **build_columns(self.window)}
        )
        boundaries = (
            self.rows.filter(self.was_cut)
            .withColumns({"opens": is_block_head, "closes": is_block_tail})
            .filter("opens OR closes")
            .drop("closes")
            .withColumns(
                build_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
            )
        )
        return self.with_rows(
            within_block.filter("NOT opens")
            .unionByName(boundaries.filter("opens"))
            .drop("opens")
        )

    def with_quantiles(
        self,
        value: Column,
        levels: Mapping[str, float],
        weight: Column | int = 1,
        rank_error: float = 0.0,
    ) -> OrderedSeries:
        """Add percentiles computed over each row's entire series, as in ``group_quantiles``.

        Exact percentiles are computed within one task if the series fits, so only split series need
        extra passes. Approximate percentiles use the same method for all series.
        """

        def join_quantiles(source_df: DataFrame) -> DataFrame:
            quantiles = group_quantiles(
                source_df, self.keys, value, levels, weight, rank_error
            )
            return self.rows.join(
                broadcast_if_small(quantiles.drop("value_count")),
                list(self.keys),
                "left",
            )

        if rank_error or not self.fits_memory:
            return self.with_rows(join_quantiles(self.rows))
        rows, unsplit_value, columns = (
            self.rows,
            value,
            {name: get("in_task", i) for i, name in enumerate(levels)},
        )
        if self.is_split:
            rows = join_quantiles(rows.filter(self.was_cut))
            unsplit_value = when(isnull(BLOCK), value)
            columns = {
                name: coalesce(name, local_quantile)
                for name, local_quantile in columns.items()
            }
        block_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        local_quantiles = percentile(unsplit_value, list(levels.values()), weight).over(
            block_window
        )
        return self.with_rows(
            rows.withColumn("in_task", local_quantiles)
            .withColumns(columns)
            .drop("in_task")
        )

    def _with_carry(
        self, aggregates: dict[str, Column], combine: Callable[[str], Column]
    ) -> DataFrame:
        """Join each row to the combined aggregates of all preceding blocks in its series."""
        block_stats = (
            self.rows.filter(self.was_cut)
            .groupBy(*self.block_keys)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )
        series_window = Window.partitionBy(*self.keys).orderBy(BLOCK)
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        carryover = block_stats.withColumns(
            {name: combine(name).over(preceding_window) for name in aggregates}
        )
        return self.rows.join(
            broadcast_if_small(carryover), list(self.block_keys), "left"
        )


def number_rows(
    rows: DataFrame, output_col: str, order: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per key, like ``row_number`` but safe for skewed keys."""
    return (
        OrderedSeries.of(rows, keys, order)
        .with_running_totals({output_col: lit(1)})
        .rows.drop(BLOCK)
    )


class _PositionSample:
    """A small random sample of sort positions, used to detect long series and choose block boundaries.

    The sample only affects load balancing: any set of boundaries gives the same results.
    """

    def __init__(
        self, rows: DataFrame, series_hash: Column, order: Sequence[str]
    ) -> None:
        task_rows = get_setting(rows.sparkSession, TASK_ROWS)
        fraction = min(1.0, _SAMPLES_PER_SERIES / task_rows)
        self._order = order
        self._probes = stage(rows.sample(fraction, seed=0).select(series_hash, *order))
        self._total = size_of(self._probes).rows
        self.partitions = math.ceil(
            self._total / fraction / get_setting(rows.sparkSession, PARTITION_ROWS)
        )
        self._blocks = min(
            _BLOCKS_PER_TASK
            * max(get_shuffle_parallelism(rows.sparkSession), self.partitions),
            _MAX_BLOCKS,
        )

        # A long series exceeds a fixed fraction of the rows, which bounds the number of long series.
        max_long_series = self._blocks // _MIN_BLOCKS_PER_SERIES
        threshold = max(task_rows * fraction, self._total / max_long_series)
        series_sizes = self._probes.groupBy("series").count().orderBy(desc("count"))
        largest = (
            series_sizes.take(max_long_series + 1) if self._total > threshold else []
        )
        self.long_series = [key for key, size in largest if size > threshold]
        self.uncut_fit_memory = not any(
            _MEMORY_FACTOR * task_rows * fraction < size <= threshold
            for _, size in largest
        )

    def cuts(self) -> tuple[Column, int]:
        """Return the sorted array of block start positions as a scalar subquery, along with its length."""
        sample_size = min(self._total, _SAMPLES_PER_BLOCK * self._blocks)
        bounds = stage(
            self._probes.sample(sample_size / self._total, seed=1)
            .filter(col("series").isin(self.long_series))
            .withColumn(
                "place",
                row_number().over(Window.partitionBy("series").orderBy(*self._order)),
            )
            .filter(col("place") % max(1, sample_size // self._blocks) == 0)
            .drop("place")
        )
        return (
            stage(
                bounds.agg(sort_array(collect_list(struct("*"))).alias("cuts"))
            ).scalar(),
            size_of(bounds).rows,
        )


def _assign_blocks(
    rows: DataFrame, position: Column, bounds: Column, num_bounds: int
) -> DataFrame:
    """Add ``block``, the number of boundaries at or before each non-null position, using binary search."""
    rows = rows.withColumn("position", position).withColumn(
        BLOCK, when(isnotnull("position"), 0)
    )
    for power in reversed(range(num_bounds.bit_length())):
        should_advance = get(bounds, col(BLOCK) + (2**power - 1)) <= col("position")
        rows = rows.withColumn(
            BLOCK, col(BLOCK) + when(should_advance, 2**power).otherwise(0)
        )
    return rows.withColumn(BLOCK, prevent_pushdown(col(BLOCK))).drop("position")
