"""Sort-merge range join of keys to all their matching prefixes, using only built-in functions.

Keys that start with ``p`` fall in the interval from ``p`` to ``p`` followed by byte 255, which never
occurs in UTF-8. These intervals are either nested or disjoint. Keys and interval endpoints are
sorted together and processed with a sweep line: an interval start pushes its prefix onto a stack,
an interval end pops it, and a key reads the stack.

Every prefix on the stack is a prefix of the current key, so its length identifies it. The stack
is therefore stored as a bitmap with one bit per (length, label) pair, and the sweep is a running
XOR. Each range partition is swept by its own task, starting from the stack carried over from the
preceding partitions. Equal keys are salted with a hash of the row, so even a hot key is spread
across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_xor,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    get,
    length,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from wattsite.operators.staging import broadcast_if_small, size_of, stage

_PUSH, _READ, _POP = 0, 1, 2
_WORD_BITS = 64


def prefix_join(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column of matching ``prefixes`` to ``probes``.

    ``probes`` has a non-null string ``key`` and an arbitrary ``row`` payload. ``prefixes`` has a
    non-null string ``prefix`` and a low-cardinality string ``label``. The stack is an array of
    ``length`` and ``label`` structs, shortest first, and is empty if nothing matches.
    """
    intervals = stage(
        prefixes.select("prefix", length("prefix").alias("length"), "label").distinct()
    )
    levels = _assign_stack_levels(intervals)
    bitmap_cols = [
        f"bits{word_index}"
        for word_index in range(size_of(levels).rows // _WORD_BITS + 1)
    ]

    endpoints = intervals.join(
        broadcast_if_small(levels), ["length", "label"]
    ).selectExpr(
        f"stack(2, binary(prefix), {_PUSH}, concat(binary(prefix), X'FF'), {_POP}) AS (position, action)",
        "level",
    )
    reads = probes.selectExpr("binary(key) AS position", f"{_READ} AS action", "row")
    events = reads.unionByName(endpoints, allowMissingColumns=True)
    partitioned = events.repartitionByRange("position", "action", xxhash64("row"))
    partitioned = stage(partitioned.withColumn("part", spark_partition_id()))
    toggles = partitioned.withColumns(
        {
            name: _level_bitmask(word_index)
            for word_index, name in enumerate(bitmap_cols)
        }
    )

    running_window = (
        Window.partitionBy("part")
        .orderBy("position", "action")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_bitmap = toggles.unionByName(
        _build_carry_over_events(toggles, bitmap_cols), allowMissingColumns=True
    ).withColumn(
        "bitmap", array(*(bit_xor(name).over(running_window) for name in bitmap_cols))
    )

    def is_level_set(entry: Column) -> Column:
        word = get("bitmap", floor(entry["level"] / _WORD_BITS).cast("int"))
        return bit_get(word, entry["level"] % _WORD_BITS) == 1

    all_levels = levels.agg(
        sort_array(collect_list(struct("level", "length", "label")))
    ).scalar()
    stack = transform(
        F.filter("levels", is_level_set), lambda entry: entry.dropFields("level")
    )
    probe_results = with_bitmap.filter(col("action") == _READ).withColumn(
        "levels", all_levels
    )
    return probe_results.select(
        col("position").cast("string").alias("key"), "row", stack.alias("stack")
    )


def _assign_stack_levels(intervals: DataFrame) -> DataFrame:
    """Assign a stack level to each distinct (length, label) pair.

    The number of levels per label is bounded by the longest prefix, regardless of the number of prefixes.
    """
    distinct_pairs = intervals.agg(
        sort_array(collect_set(struct("length", "label"))).alias("places")
    )
    return stage(
        distinct_pairs.select(posexplode("places").alias("level", "place")).select(
            "level", "place.*"
        )
    )


def _level_bitmask(word_index: int) -> Column:
    return expr(
        f"IF(level DIV {_WORD_BITS} = {word_index}, shiftleft(1L, level % {_WORD_BITS}), 0L)"
    )


def _build_carry_over_events(toggles: DataFrame, bitmap_cols: list[str]) -> DataFrame:
    """Build one event per partition that sorts first and pushes the intervals left open by earlier partitions."""
    partition_deltas = toggles.groupBy("part").agg(
        *(bit_xor(name).alias(name) for name in bitmap_cols)
    )
    preceding_window = (
        Window.partitionBy(lit(0))
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partition_deltas.select(
        "part",
        *(bit_xor(name).over(preceding_window).alias(name) for name in bitmap_cols),
    )
