"""The three stages of a siting study: compute point metrics, score the points, select the sites.

The last two stages handle one study or thousands in the same way, sharing all Spark jobs across them.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit

from wattsite.errors import IncompleteFeaturesError
from wattsite.market import FEATURES, POINT
from wattsite.operators import basis, features, model, portfolio, risk, spreads
from wattsite.operators.correlation import correlate_pairs
from wattsite.operators.normalize import union_batches
from wattsite.operators.panel import get_study_keys
from wattsite.operators.series import OrderedSeries
from wattsite.operators.staging import (
    attach_study_columns,
    broadcast_if_small,
    run_in_parallel,
    size_of,
    stage,
)
from wattsite.options import SelectionOptions
from wattsite.session import make_scratch_path
from wattsite.sources.formats import write_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Studies:
    """A set of studies keyed by the ``by`` columns, or a single study if ``by`` is empty.

    All studies share ``options``; ``varying`` overrides individual options with expressions over
    the ``by`` columns. If ``top_m`` varies, ``options`` must hold its maximum value.
    """

    options: SelectionOptions = SelectionOptions()
    by: tuple[str, ...] = ()
    varying: Mapping[str, Column] = field(default_factory=dict)

    def option(self, name: str) -> Column:
        return self.varying.get(name, lit(getattr(self.options, name)))


@dataclass(frozen=True)
class Measures:
    """Per-point metrics derived from prices. Reading these tables does not rescan the prices."""

    days: DataFrame
    monthly: DataFrame
    features: DataFrame


@dataclass(frozen=True)
class Scores:
    """Fitted models and a scorecard with ``v_i``, ``d_i``, features and ``hurdle`` per modelled point."""

    models: DataFrame
    scorecard: DataFrame


def resolve_window_rows(panel: OrderedSeries, options: SelectionOptions) -> int:
    """Return a single study's rolling window size, from its options if set or else inferred from prices."""
    if options.interval_minutes:
        return spreads.rows_per_cycle(options.interval_minutes)
    return spreads.infer_window_rows(panel)


def measure_study(
    panel: OrderedSeries,
    options: SelectionOptions = SelectionOptions(),
    folder: str | None = None,
) -> Measures:
    """Compute point metrics for a single-study panel.

    Points with missing features are written to the CSV table ``left_out_points`` in ``folder``, which
    defaults to a new scratch folder. The path is reported in a warning, or in an error in strict mode.
    """
    with panel.cached() as panel:
        basis.require_hub(panel.rows, options.hub)
        measures = _build_measures(
            panel,
            lambda: features.daily_point_stats(
                panel, resolve_window_rows(panel, options)
            ),
            options.hub,
        )
    _report_excluded_points(
        features.left_out_points(measures.features, options.features),
        folder,
        options.strict,
    )
    return measures


def monthly_proxies(panel: OrderedSeries) -> DataFrame:
    """Compute and stage the monthly revenue proxies of a single study. No hub is required."""
    with panel.cached() as panel:
        return stage(risk.monthly_revenue_proxy(spreads.daily_spread(panel)))


def measure_studies(
    panel: OrderedSeries, hub: str | Column, cadence: DataFrame
) -> Measures:
    """Compute metrics for all studies in a cached panel, using window sizes from the staged ``cadence``.

    Spark needs the window size at planning time, so the plan has one branch per distinct size
    (fewer than thirty are possible). Studies with zero cadence are skipped.
    """
    window_sizes = [
        row[0] for row in cadence.select("window_rows").dropna().distinct().collect()
    ]

    def compute_daily_stats(window_size: int) -> DataFrame:
        matching_studies = broadcast_if_small(cadence).filter(
            col("window_rows") == window_size
        )
        rows = panel.rows.join(
            matching_studies, list(get_study_keys(panel)), "left_semi"
        )
        return features.daily_point_stats(panel.with_rows(rows), window_size)

    return _build_measures(
        panel,
        lambda: union_batches(
            [compute_daily_stats(size) for size in window_sizes or [1]]
        ),
        hub,
    )


def training_set(
    points: DataFrame, monthly: DataFrame, studies: Studies = Studies()
) -> DataFrame:
    """Return the modelled points with their features and target ``y``."""
    modelled = features.modelled_points(points, studies.options.features)
    return modelled.join(
        risk.expected_revenue(monthly, studies.by), [*studies.by, POINT]
    )


def fit_models(
    points: DataFrame, monthly: DataFrame, studies: Studies = Studies()
) -> DataFrame:
    """Fit an expected revenue model for each study."""
    hyperparams = [
        studies.option(name) for name in ("model_name", "reg_alpha", "l1_ratio")
    ]
    return model.fit_model(
        training_set(points, monthly, studies),
        *hyperparams,
        studies.options.features,
        studies.by,
    )


def monthly_shortfalls(monthly: DataFrame, studies: Studies = Studies()) -> DataFrame:
    """Compute monthly shortfalls against each study's configured hurdle, falling back to the market hurdle."""
    hurdle = studies.option("hurdle").cast("double")
    if studies.options.hurdle is None:
        monthly = attach_study_columns(
            monthly, risk.revenue_hurdle(monthly, studies.by), studies.by
        )
        hurdle = coalesce(hurdle, "hurdle")
    return risk.monthly_shortfall(monthly.withColumn("hurdle", hurdle))


def score_points(
    points: DataFrame, monthly: DataFrame, studies: Studies = Studies()
) -> Scores:
    """Fit each study's model on the features in ``points``, then score attractiveness and downside risk."""
    by = studies.by
    feature_names = studies.options.features
    models, downside = run_in_parallel(
        points.sparkSession,
        lambda: fit_models(points, monthly, studies),
        lambda: stage(risk.cvar_shortfall(monthly_shortfalls(monthly, studies), by)),
    )
    scored = model.attractiveness_score(
        features.modelled_points(points, feature_names), models, feature_names, by
    )
    scorecard = scored.join(downside, [*by, POINT]).select(
        *by, POINT, "v_i", "d_i", *FEATURES, "hurdle"
    )
    return Scores(models, stage(scorecard))


def rank_candidates(scores: DataFrame, studies: Studies = Studies()) -> DataFrame:
    """Rank and stage each study's top candidates from a staged table of ``v_i`` and ``d_i``."""
    max_candidates = (
        studies.options.top_m
        if studies.by
        else min(studies.options.top_m, size_of(scores).rows)
    )
    scores = scores.select(*studies.by, POINT, "v_i", "d_i")
    adjusted = portfolio.risk_adjusted_score(scores, studies.option("risk_alpha"))
    ranked = portfolio.top_candidates(adjusted, max_candidates, studies.by)
    return stage(ranked.filter(col("candidate_rank") <= studies.option("top_m")))


def rho_from_prices(
    prices: DataFrame, hub: str | Column, by: tuple[str, ...] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform for ``choose_sites`` that computes correlations only for its input pairs.

    ``by`` lists the study key columns of ``prices``. Studies with the same prices share the computation.
    """
    return lambda pairs: portfolio.with_correlation(
        pairs, correlate_pairs(pairs, prices, hub, by), by
    )


def choose_sites(
    scores: DataFrame,
    add_rho: Callable[[DataFrame], DataFrame],
    studies: Studies = Studies(),
) -> DataFrame:
    """Return ``top3``, ``objective`` and ``hurdle`` for each study with at least three candidates."""
    by = studies.by
    corr_lambda = studies.option("corr_lambda")
    candidates = portfolio.prune_candidates(
        rank_candidates(scores, studies), corr_lambda, by
    )
    pairs = add_rho(stage(portfolio.candidate_pairs(candidates, by)))
    selections = portfolio.select_portfolio(
        portfolio.portfolio_scores(pairs, corr_lambda, by), by
    )
    return attach_study_columns(
        selections, scores.groupBy(*by).agg(first("hurdle").alias("hurdle")), by
    )


def _report_excluded_points(
    points: DataFrame, folder: str | None, strict: bool
) -> None:
    count, example_point = points.agg(F.count("*"), F.min(POINT)).first()
    if not count:
        return
    path = (
        f"{folder or make_scratch_path(points.sparkSession, 'study')}/left_out_points"
    )
    write_csv(points, path)
    message = f"{count} point(s), such as {example_point!r}, share no time with the hub and cannot be modelled. See {path}"
    if strict:
        raise IncompleteFeaturesError(message)
    log.warning(message)


def _build_measures(
    panel: OrderedSeries,
    compute_daily_stats: Callable[[], DataFrame],
    hub: str | Column,
) -> Measures:
    def stage_price_aggregates() -> tuple[DataFrame, DataFrame]:
        daily_stats = stage(compute_daily_stats())
        return daily_stats, stage(
            risk.monthly_revenue_proxy(daily_stats, get_study_keys(panel))
        )

    def stage_basis_features() -> DataFrame:
        return stage(basis.basis_features(basis.basis_series(panel, hub)))

    (daily_stats, monthly), basis_features = run_in_parallel(
        panel.rows.sparkSession, stage_price_aggregates, stage_basis_features
    )
    assembled = features.assemble_features(
        features.price_features(daily_stats, panel.keys), basis_features, panel.keys
    )
    return Measures(daily_stats, monthly, stage(assembled.drop("basis_abs_p90")))
