"""Run multiple selections in one job: per point list, per risk setting and per quarter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    trunc,
    when,
)

from wattsite.market import POINT
from wattsite.operators import features, model, risk, spreads
from wattsite.operators.joins import skew_aware_join
from wattsite.operators.normalize import normalize_prices, row_positions
from wattsite.operators.panel import price_panel
from wattsite.operators.point_lists import read_lines
from wattsite.operators.portfolio import require_enough_candidates
from wattsite.operators.series import OrderedSeries
from wattsite.operators.staging import attach_study_columns, broadcast_if_small, stage
from wattsite.options import SelectionOptions
from wattsite.plans import study
from wattsite.plans.study import Studies


def selection_per_list(
    panel: OrderedSeries,
    lines: DataFrame,
    options: SelectionOptions = SelectionOptions(),
) -> DataFrame:
    """Fit a model and select sites among the members of each point list.

    Point metrics are computed once, over all prices. A list's members are its points plus the hub.
    Empty lists cover all points and share a single study.
    """
    point_lists = read_lines(lines).select("list_name", POINT).distinct()
    study_key = concat(lit("list "), "list_name")
    list_studies = point_lists.groupBy("list_name").agg(
        when(count(POINT) > 0, study_key).otherwise("all").alias("study")
    )
    member = explode(array(POINT, lit(options.hub)))
    list_members = (
        point_lists.dropna()
        .select(study_key.alias("study"), member.alias(POINT))
        .distinct()
    )
    studies = Studies(options, ("study",))

    with panel.cached() as panel:
        measures = study.measure_study(panel, options)
        members = stage(
            list_members.unionByName(
                measures.features.selectExpr("'all' AS study", POINT)
            )
        )
        points, monthly = (
            stage(skew_aware_join(members, df, [POINT]))
            for df in (measures.features, measures.monthly)
        )
        scores = study.score_points(points, monthly, studies)
        selections = study.choose_sites(
            scores.scorecard, study.rho_from_prices(panel.rows, options.hub), studies
        )

    return (
        list_studies.join(scores.models.select("study", "points"), "study", "left")
        .join(selections, "study", "left")
        .selectExpr(
            "list_name",
            "coalesce(points, 0) AS modelled_points",
            "top3",
            "objective",
            "hurdle",
        )
    )


def portfolio_sensitivity(
    panel: OrderedSeries,
    options: SelectionOptions = SelectionOptions(),
    hurdle_percentiles: Sequence[int] = (10, 25, 50),
    risk_alphas: Sequence[float] = (0.0, 1.0, 4.0),
    corr_lambdas: Sequence[float] = (0.0, 0.5, 5.0, 50.0, 500.0),
) -> DataFrame:
    """Select sites for every combination of hurdle percentile, risk weight and correlation weight.

    The model and correlations do not depend on these parameters, so they are computed once.
    """
    weight_grid = {"risk_alpha": risk_alphas, "corr_lambda": corr_lambdas}
    studies = Studies(
        options,
        ("hurdle_percentile", *weight_grid),
        {name: col(name) for name in weight_grid},
    )
    levels = {f"p{percentile}": percentile / 100 for percentile in hurdle_percentiles}
    stack_args = ", ".join(
        f"{percentile}L, p{percentile}" for percentile in hurdle_percentiles
    )

    with panel.cached() as panel:
        measures = study.measure_study(panel, options)
        modelled = features.modelled_points(measures.features, options.features)
        require_enough_candidates(min(modelled.count(), options.top_m))
        fitted = study.fit_models(modelled, measures.monthly, Studies(options))
        monthly = attach_study_columns(
            measures.monthly, risk.revenue_hurdle(measures.monthly, levels=levels)
        ).selectExpr(
            POINT,
            "r_i_m",
            f"stack({len(levels)}, {stack_args}) AS (hurdle_percentile, hurdle)",
        )
        scores = risk.cvar_shortfall(
            risk.monthly_shortfall(monthly), ["hurdle_percentile"]
        ).join(
            model.attractiveness_score(modelled, fitted, options.features).select(
                POINT, "v_i"
            ),
            POINT,
        )
        scores = stage(scores)
        for name, values in weight_grid.items():
            scores = scores.withColumn(
                name, explode(lit([float(value) for value in values]))
            )
        selections = study.choose_sites(
            scores, study.rho_from_prices(panel.rows, options.hub), studies
        )
    return selections.select(*studies.by, "hurdle", "top3", "objective")


def selection_backtest(
    reports: DataFrame, options: SelectionOptions = SelectionOptions()
) -> DataFrame:
    """Select sites independently for each delivery quarter and evaluate them on the next quarter.

    ``next_selected_y`` is the selected sites' mean expected revenue in the next quarter, and
    ``next_market_y`` is the mean over all points. Quarters with no selection are retained with nulls.
    """
    by = ("quarter_start",)
    studies = Studies(options, by)
    quarterly = normalize_prices(
        reports, keep=[trunc("deliverydate", "quarter").alias("quarter_start")]
    )
    with price_panel(quarterly, by, row_positions(reports)).cached() as panel:
        cadence = stage(spreads.infer_cadence(panel))
        measures = study.measure_studies(panel, options.hub, cadence)
        scores = study.score_points(measures.features, measures.monthly, studies)
        add_rho = study.rho_from_prices(panel.rows, options.hub, by)
        selections = stage(
            study.choose_sites(scores.scorecard, add_rho, studies).drop("hurdle")
        )

    next_quarter_revenue = (
        risk.expected_revenue(measures.monthly, by)
        .withColumn("quarter_start", add_months("quarter_start", -3))
        .join(broadcast_if_small(selections), list(by), "left")
        .groupBy(*by)
        .agg(
            avg(when(array_contains("top3", col(POINT)), col("y"))).alias(
                "next_selected_y"
            ),
            avg("y").alias("next_market_y"),
        )
    )
    return (
        cadence.select(*by)
        .join(selections, list(by), "left")
        .join(next_quarter_revenue, list(by), "left")
    )
