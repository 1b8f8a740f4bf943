"""Bootstrap analysis of how sensitive a selection is to the observed days.

Days are sampled with replacement, using the same sample for all points, and each fills one calendar
slot. A sampled day retains its spread and the runs and sign changes that start on it. Prices are
therefore sorted only once, and each resample reduces to a set of per-day weights.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    stddev_pop,
    unix_date,
)

from wattsite.functions.clock import price_date
from wattsite.market import FEATURES, POINT, TOLERANCE
from wattsite.operators import basis, correlation, features, risk
from wattsite.operators.basis import FEATURE_LEVELS, MARKER_COLUMNS
from wattsite.operators.portfolio import require_enough_candidates, with_correlation
from wattsite.operators.quantiles import group_quantiles, quantile_floor
from wattsite.operators.series import OrderedSeries
from wattsite.operators.staging import (
    attach_study_columns,
    broadcast_if_small,
    run_in_parallel,
    persisted,
    stage,
)
from wattsite.options import SelectionOptions
from wattsite.plans import study
from wattsite.session import get_shuffle_parallelism

_RESAMPLE_KEYS = ("resample",)
_RESAMPLE_POINT_KEYS = (*_RESAMPLE_KEYS, POINT)
_BASIS_COLUMNS = (*FEATURE_LEVELS, "basis_sign_flip_rate", "basis_extreme_avg_runlen")


def selection_stability(
    panel: OrderedSeries,
    options: SelectionOptions = SelectionOptions(),
    num_resamples: int = 50,
    seed: int = 7,
) -> DataFrame:
    """Rerun the full selection on bootstrap resamples and count how often each point is selected.

    Features, model, hurdle, downside risk and correlations are recomputed for each resample.
    ``mean_base`` and ``base_deviation`` summarize the point's risk-adjusted score across resamples.
    """
    spark = panel.rows.sparkSession
    studies = study.Studies(options, _RESAMPLE_KEYS)
    with panel.cached() as panel:
        basis.require_hub(panel.rows, options.hub)
        daily_stats = stage(
            features.daily_point_stats(panel, study.resolve_window_rows(panel, options))
        )
        draws = stage(bootstrap_days(daily_stats, num_resamples, seed))
        times_drawn = broadcast_if_small(
            draws.groupBy(*_RESAMPLE_KEYS, "price_date").agg(
                count("*").alias("times_drawn")
            )
        )
        sampled_days = daily_stats.repartition(
            get_shuffle_parallelism(spark), POINT
        ).join(broadcast_if_small(draws), "price_date")
        sampled_days = sampled_days.withColumn("price_date", col("slot_date"))
        price_features, basis_features, monthly = run_in_parallel(
            spark,
            lambda: stage(features.price_features(sampled_days, _RESAMPLE_POINT_KEYS)),
            lambda: _resampled_basis_features(
                basis.basis_series(panel, options.hub), times_drawn
            ),
            lambda: stage(risk.monthly_revenue_proxy(sampled_days, _RESAMPLE_KEYS)),
        )
        points = stage(
            features.assemble_features(
                price_features, basis_features, _RESAMPLE_POINT_KEYS
            ).select(*_RESAMPLE_POINT_KEYS, *FEATURES)
        )
        scores = study.score_points(points, monthly, studies)
        require_enough_candidates(
            min(scores.models.agg(F.max("points")).first()[0] or 0, options.top_m)
        )
        add_rho = partial(
            _with_resampled_rho,
            prices=panel.rows,
            hub=options.hub,
            times_drawn=times_drawn,
        )
        selections = study.choose_sites(scores.scorecard, add_rho, studies)

    selected_points = selections.select(
        *_RESAMPLE_KEYS, explode("top3").alias(POINT), lit(True).alias("won")
    )
    base_score = col("v_i") - col("d_i") * options.risk_alpha
    return (
        scores.scorecard.join(selected_points, list(_RESAMPLE_POINT_KEYS), "left")
        .groupBy(POINT)
        .agg(
            lit(num_resamples).cast("long").alias("resamples"),
            count("*").alias("times_modelled"),
            count("won").alias("times_selected"),
            (count("won") / num_resamples).alias("selection_share"),
            avg(base_score).alias("mean_base"),
            stddev_pop(base_score).alias("base_deviation"),
        )
    )


def bootstrap_days(daily_stats: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Sample a ``price_date`` with replacement for every ``slot_date`` in each ``resample``."""
    calendar = (
        daily_stats.select("price_date")
        .distinct()
        .agg(sort_array(collect_list("price_date")).alias("dates"))
    )
    index_expr = f"CAST(pmod(xxhash64({seed}L, resample, slot), size(dates)) AS INT)"
    draws_expr = f"transform(dates, slot -> struct(slot AS slot_date, dates[{index_expr}] AS price_date))"
    resample_calendars = calendar.selectExpr(
        "dates", f"explode(sequence(1, {num_resamples})) AS resample"
    )
    return resample_calendars.selectExpr("resample", f"inline({draws_expr})")


def _with_resampled_rho(
    pairs: DataFrame, prices: DataFrame, hub: str, times_drawn: DataFrame
) -> DataFrame:
    """Add ``rho`` to each resample's pairs. Pair moments are computed once per day and weighted by draw count."""
    daily_moments = correlation.correlate_pairs(
        pairs, prices.select("*", price_date()), hub, parts=["price_date"]
    )
    pooled = correlation.pool_correlation(
        stage(daily_moments).join(times_drawn, "price_date"),
        "times_drawn",
        _RESAMPLE_KEYS,
    )
    return with_correlation(pairs, pooled, _RESAMPLE_KEYS)


def _resampled_basis_features(
    series: OrderedSeries, times_drawn: DataFrame
) -> DataFrame:
    """Return staged basis features per resample and point. Only series too long for one task are replicated."""
    if not series.fits_memory:
        return _basis_features_by_replication(series, times_drawn)
    if not series.is_split:
        return _basis_features_by_weighting(series, times_drawn)
    unsplit_series = OrderedSeries(
        series.rows.filter(~series.is_long), series.block_keys, series.order
    )
    unsplit_features, split_features = run_in_parallel(
        series.rows.sparkSession,
        lambda: _basis_features_by_weighting(unsplit_series, times_drawn),
        lambda: _basis_features_by_replication(
            series.with_rows(series.rows.filter(series.was_cut)), times_drawn
        ),
    )
    return unsplit_features.unionByName(split_features.select(unsplit_features.columns))


def _basis_features_by_weighting(
    series: OrderedSeries, times_drawn: DataFrame
) -> DataFrame:
    """Compute ``_resampled_basis_features`` by weighting each series within a single task.

    The weight matrix is built on the driver; its width is bounded by the number of calendar days.
    """
    day = unix_date("price_date").alias("day")
    draw_counts = times_drawn.select(*_RESAMPLE_KEYS, day, "times_drawn").toArrow()
    (resample_ids, row_idx), (days, col_idx) = (
        np.unique(draw_counts[name], return_inverse=True)
        for name in (*_RESAMPLE_KEYS, "day")
    )
    # The extra last column gives zero weight to days that were never sampled.
    day_weights = np.zeros((len(resample_ids), len(days) + 1), np.int64)
    day_weights[row_idx, col_idx] = draw_counts["times_drawn"].to_numpy()

    markers = (
        basis.add_basis_markers(series)
        .select("*", price_date())
        .select(*series.keys, day, *MARKER_COLUMNS)
    )
    schema = ", ".join(
        [
            "resample int",
            f"{POINT} string",
            *(f"{name} double" for name in _BASIS_COLUMNS),
        ]
    )
    return stage(
        markers.groupBy(*series.keys).applyInArrow(
            lambda group: _aggregate_weighted_markers(
                group, resample_ids, days, day_weights
            ),
            schema,
        )
    )


def _aggregate_weighted_markers(
    markers: pa.Table,
    resample_ids: np.ndarray,
    days: np.ndarray,
    day_weights: np.ndarray,
) -> pa.Table:
    """Compute the ``aggregate_basis_markers`` features for one point under each resample's ``day_weights``."""
    order = np.argsort(markers["size"].to_numpy())
    day, abs_basis, previous_abs_basis, sign, previous_sign, weight = (
        markers[name].to_numpy()[order] for name in ("day", *MARKER_COLUMNS)
    )
    day_idx = np.where(np.isin(day, days), np.searchsorted(days, day), len(days))
    row_metrics = weight, weight * ~np.isnan(sign), sign * previous_sign < 0
    totals, signed_rows, flips = (
        day_weights @ np.bincount(day_idx, metric, len(days) + 1)
        for metric in row_metrics
    )

    nonempty_indices = np.flatnonzero(totals)
    feature_values = np.empty((len(_BASIS_COLUMNS), len(nonempty_indices)))
    for output_idx, resample_idx in enumerate(nonempty_indices):
        draw_counts = day_weights[resample_idx][day_idx]
        positions = np.array(list(FEATURE_LEVELS.values())) * (totals[resample_idx] - 1)
        ranks = np.array([np.floor(positions), np.ceil(positions)], np.int64)
        low, high = abs_basis[
            np.searchsorted(np.cumsum(draw_counts * weight), ranks, "right")
        ]
        quantiles = dict(
            zip(
                FEATURE_LEVELS,
                np.where(low < high, low + (positions - ranks[0]) * (high - low), low),
            )
        )
        extreme_idx = np.flatnonzero(abs_basis - quantiles["basis_abs_p90"] > TOLERANCE)
        run_count = draw_counts[extreme_idx][
            ~(previous_abs_basis[extreme_idx] - quantiles["basis_abs_p90"] > TOLERANCE)
        ].sum()
        flip_rate = flips[resample_idx] / max(signed_rows[resample_idx] - 1, 1)
        feature_values[:, output_idx] = (
            *quantiles.values(),
            flip_rate,
            draw_counts[extreme_idx] @ weight[extreme_idx] / max(run_count, 1),
        )
    keys = resample_ids[nonempty_indices].astype(np.int32), pa.repeat(
        markers[POINT][0], len(nonempty_indices)
    )
    return pa.table(
        [*keys, *feature_values], names=[*_RESAMPLE_POINT_KEYS, *_BASIS_COLUMNS]
    )


def _basis_features_by_replication(
    series: OrderedSeries, times_drawn: DataFrame
) -> DataFrame:
    """Compute ``_resampled_basis_features`` for series of any length by replicating rows per resample."""
    with (
        persisted(
            basis.add_basis_markers(series).select(POINT, price_date(), *MARKER_COLUMNS)
        ) as markers,
        persisted(_collapse_non_extreme_rows(markers, times_drawn)) as collapsed,
    ):
        sampled = collapsed.join(times_drawn, "price_date")
        count_expr = "count * times_drawn"
        quantiles = group_quantiles(
            sampled,
            _RESAMPLE_POINT_KEYS,
            col("size"),
            FEATURE_LEVELS,
            expr(f"weight * {count_expr}"),
        )
        return stage(
            basis.aggregate_basis_markers(
                attach_study_columns(sampled, quantiles, _RESAMPLE_POINT_KEYS),
                _RESAMPLE_POINT_KEYS,
                count_expr,
            )
        )


def _collapse_non_extreme_rows(markers: DataFrame, times_drawn: DataFrame) -> DataFrame:
    """Pre-aggregate each day's non-extreme rows into a few rows with a ``count`` before replication.

    The exact magnitude of a basis below the 90th percentile in every resample affects no feature.
    A coarse daily histogram is enough to find such a lower bound for each point.
    """
    histogram = markers.groupBy(
        POINT, "price_date", expr("floor(log1p(size) * 4) AS band")
    ).agg(F.min("size").alias("size"), F.sum("weight").alias("weight"))
    level = min(FEATURE_LEVELS.values())
    weight = expr("weight * times_drawn")
    lower_bounds = quantile_floor(
        histogram.join(times_drawn, "price_date"),
        _RESAMPLE_POINT_KEYS,
        col("size"),
        level,
        weight,
    )
    lower_bounds = lower_bounds.groupBy(POINT).agg(F.min("floor").alias("floor"))
    thresholded_cols = {
        name: expr(f"IF(size < floor, 0D, {name})")
        for name in ("size", "previous_size")
    }
    return (
        attach_study_columns(markers, lower_bounds, [POINT])
        .withColumns(thresholded_cols)
        .groupBy(markers.columns)
        .count()
    )
