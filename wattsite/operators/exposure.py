"""Exposure to negative prices, which pay a battery to charge, and spikes, which pay it to discharge.

A run is a maximal sequence of consecutive rows above a threshold. Mean run length is the number
of such rows divided by the number of rows that start a run, so it only needs two counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, min_by, struct

from wattsite.market import POINT, SPIKE_THRESHOLDS
from wattsite.operators.series import OrderedSeries


def mean_run_length(row_count: Column, run_count: Column) -> Column:
    """Return the mean number of rows per run, or 0 if there are no runs."""
    return row_count / greatest(run_count, lit(1))


def negative_price_frequency(
    prices: DataFrame, keys: Sequence[str] = (POINT,)
) -> DataFrame:
    """Compute the count and fraction of strictly negative prices for each point."""
    counts = prices.groupBy(*keys).agg(*exposure_counts(thresholds=()))
    return counts.withColumn("cheap_freq_lt0", F.expr("negative_rows / price_rows"))


def exposure_counts(thresholds: Sequence[int] = SPIKE_THRESHOLDS) -> list[Column]:
    """Return aggregate expressions that count all rows, negative rows, spike rows and spike runs.

    The counts are additive across days. Run counts require a ``previous_price`` column.
    """
    count_exprs = ["count(*) AS price_rows", "count_if(price < 0) AS negative_rows"]
    for threshold in thresholds:
        is_run_start = (
            f"price > {threshold} AND (previous_price > {threshold}) IS NOT TRUE"
        )
        count_exprs += [
            f"count_if(price > {threshold}) AS rows_gt{threshold}",
            f"count_if({is_run_start}) AS runs_gt{threshold}",
        ]
    return [F.expr(expr) for expr in count_exprs]


def count_exposure(
    panel: OrderedSeries, thresholds: Sequence[int] = SPIKE_THRESHOLDS
) -> DataFrame:
    """Compute ``exposure_counts`` over each full series."""
    return (
        panel.with_previous(previous_price="price")
        .rows.groupBy(*panel.keys)
        .agg(*exposure_counts(thresholds))
    )


def exposure_features() -> list[Column]:
    """Return aggregate expressions that roll up ``exposure_counts`` into exposure features."""
    features = [F.expr("sum(negative_rows) / sum(price_rows) AS cheap_freq_lt0")]
    for threshold in SPIKE_THRESHOLDS:
        spike_rows = F.sum(f"rows_gt{threshold}")
        run_count = F.sum(f"runs_gt{threshold}")
        features.append(
            (spike_rows / F.sum("price_rows")).alias(f"spike_freq_gt{threshold}")
        )
        features.append(
            mean_run_length(spike_rows, run_count).alias(f"spike_runlen_gt{threshold}")
        )
    return features


def spike_exposure(
    panel: OrderedSeries, thresholds: Sequence[int] = SPIKE_THRESHOLDS
) -> DataFrame:
    """Compute the frequency and mean run length of prices strictly above each threshold, per point."""
    counts = count_exposure(panel, thresholds)
    stack_args = ", ".join(
        f"{threshold}L, rows_gt{threshold}, runs_gt{threshold}"
        for threshold in thresholds
    )
    stack_sql = (
        f"stack({len(thresholds)}, {stack_args}) AS (threshold, spike_rows, run_count)"
    )
    return counts.selectExpr(*panel.keys, "price_rows", stack_sql).select(
        *panel.keys,
        "threshold",
        "spike_rows",
        F.expr("spike_rows / price_rows").alias("spike_freq"),
        "run_count",
        mean_run_length(col("spike_rows"), col("run_count")).alias("spike_runlen"),
    )


def spike_episodes(
    panel: OrderedSeries, thresholds: Sequence[int] = SPIKE_THRESHOLDS
) -> DataFrame:
    """Return one row per threshold and run, with its start, end, length, peak and mean price.

    Uses gaps-and-islands grouping: rows in a run share ``calm_before``, the running count of non-spike prices.
    """
    non_spike_flags = {
        f"calm_le{threshold}": (col("price") <= threshold).cast("long")
        for threshold in thresholds
    }
    stack_args = ", ".join(
        f"{threshold}L, calm_le{threshold}" for threshold in thresholds
    )
    spikes = (
        panel.with_running_totals(non_spike_flags)
        .rows.filter(col("price") > min(thresholds))
        .selectExpr(
            "*", f"stack({len(thresholds)}, {stack_args}) AS (threshold, calm_before)"
        )
        .filter("price > threshold")
    )
    return spikes.groupBy(*panel.keys, "threshold", "calm_before").agg(
        min_by("seq", struct(*panel.order)).alias("first_seq"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("length_rows"),
        F.max("price").alias("peak_price"),
        avg("price").alias("mean_price"),
    )
