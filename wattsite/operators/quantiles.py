"""Distributed percentiles for arbitrarily large groups.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
avoids shuffling the input rows: a histogram built with map-side aggregation locates the bucket
containing the target rank, and the next pass considers only that bucket. Two passes usually
suffice, and each additional pass narrows an oversized bucket by a factor of about 1,000.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, lit, when

from wattsite.operators.staging import broadcast_if_small, stage
from wattsite.session import TASK_ROWS, get_setting

# The first histogram uses logarithmic buckets about 3% wide; later passes use equal-width buckets.
_LOG_SCALE = 32
_EVEN_BUCKETS = 1024


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    levels: Mapping[str, float],
    weight: Column | int = 1,
    rank_error: float = 0.0,
) -> DataFrame:
    """Return one row per key with ``value_count`` and a quantile column for each entry in ``levels``.

    Level ``p`` is interpolated linearly at position ``p * (value_count - 1)`` of the sorted
    values. ``weight`` is each row's frequency. Nulls are ignored, and keys with no values are
    omitted. ``df`` is scanned several times, so it should be cached or staged.

    The result is exact unless ``rank_error`` allows a relative rank error. In that case the
    estimate is the minimum of the first bucket within the error bound. It requires no sort of the
    values and depends only on the group's own data, not on configuration or other groups.
    """
    values = _weighted_values(df, keys, value, weight)
    exploded_levels = explode(lit(sorted({float(level) for level in levels.values()})))
    brackets = stage(
        _initial_brackets(
            values, keys, exploded_levels, 1 / rank_error if rank_error else _LOG_SCALE
        )
    )
    max_task_rows = 0 if rank_error else get_setting(df.sparkSession, TASK_ROWS)
    # Values join to brackets on the group keys; without any, use level as the join key.
    keyed_df = values if keys else values.withColumn("level", exploded_levels)
    needs_refinement = f"low < high AND inside > {rank_error} * total + 1"
    while (
        max_bucket_size := brackets.filter(needs_refinement)
        .agg(F.max("inside"))
        .first()[0]
    ):
        brackets = _refine_brackets(
            keyed_df, brackets, keys, needs_refinement, max_task_rows
        )
        if max_bucket_size <= max_task_rows:
            break
        brackets = stage(brackets)

    # Each bracket now represents one value. Interpolate if the position falls between it and the next.
    fraction = expr("level * (total - 1) - (below + inside - 1)")
    quantile = when(
        fraction > 0, col("low") + fraction * expr("above - low")
    ).otherwise(col("low"))
    return brackets.groupBy(*keys, col("total").alias("value_count")).agg(
        *(
            F.max(when(col("level") == level, quantile)).alias(name)
            for name, level in levels.items()
        )
    )


def quantile_floor(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    level: float,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute a lower bound, ``floor``, on each key's quantile in a single pass.

    Decreasing values that are below the bound does not affect percentiles at or above ``level``.
    """
    brackets = _initial_brackets(
        _weighted_values(df, keys, value, weight), keys, lit(level)
    )
    return brackets.selectExpr(*keys, "low AS floor")


def _weighted_values(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | int
) -> DataFrame:
    values = df.select(
        *keys, value.cast("double").alias("value"), lit(weight).alias("weight")
    )
    return values.filter("value IS NOT NULL")


def _initial_brackets(
    values: DataFrame, keys: Sequence[str], level: Column, scale: float = _LOG_SCALE
) -> DataFrame:
    log_bucket = expr(f"signum(value) * floor(log1p(abs(value)) * {scale})")
    total = F.sum("inside").over(Window.partitionBy(*keys, "level"))
    histogram = (
        _histogram(values, keys, log_bucket)
        .withColumn("level", level)
        .withColumns(
            {"total": total, "below": lit(0), "above": lit(None).cast("double")}
        )
    )
    return _find_rank_bucket(histogram, keys)


def _histogram(values: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    return values.groupBy(*keys, bucket.alias("bucket")).agg(
        F.sum("weight").alias("inside"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_rank_bucket(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bracket (the bucket containing the target rank) for each key and level.

    ``below`` counts the key's values below the bucket; ``above`` is the smallest value above it.
    """
    window = Window.partitionBy(*keys, "level").orderBy("low")
    cumulative_count = F.sum("inside").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = histogram.withColumns(
        {
            "below": expr("below - inside") + cumulative_count,
            "above": coalesce(lead("low").over(window), "above"),
        }
    )
    return ranked_df.filter(
        "floor(level * (total - 1)) BETWEEN below AND below + inside - 1"
    ).drop("bucket")


def _refine_brackets(
    values: DataFrame,
    brackets: DataFrame,
    keys: Sequence[str],
    needs_refinement: str,
    max_task_rows: int,
) -> DataFrame:
    """Narrow each unresolved bracket to a single value, or to a finer bucket if it is too large to sort."""
    joined_df = values.join(broadcast_if_small(brackets), list(keys) or ["level"])
    linear_bucket = f"floor((value - low) / (high - low) * {_EVEN_BUCKETS})"
    bucket = expr(
        f"CASE WHEN NOT ({needs_refinement}) THEN low WHEN inside > {max_task_rows} THEN {linear_bucket} ELSE value END"
    )
    histogram = _histogram(
        joined_df.filter("value BETWEEN low AND high"),
        [*keys, "level", "total", "below", "above"],
        bucket,
    )
    return _find_rank_bucket(histogram, keys)
