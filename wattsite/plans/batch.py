"""Batch execution of a table of selection run requests.

Runs are processed in batches of bounded size. Runs in a batch share all their Spark jobs, and those
with the same date range, hub and point list also share their computed metrics. Each batch's results
are committed in one transaction, so an interrupted job resumes with the pending runs.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    get,
    isnull,
    lit,
    when,
)

from wattsite.errors import InvalidOptionsError
from wattsite.market import POINT
from wattsite.operators.normalize import (
    normalize_prices,
    row_positions,
    scan_price_report,
)
from wattsite.operators.point_lists import read_lines
from wattsite.operators.series import OrderedSeries
from wattsite.operators.spreads import infer_cadence
from wattsite.operators.staging import broadcast_if_small, parameter_table, stage
from wattsite.options import SelectionOptions
from wattsite.plans import study
from wattsite.sources.store import TableSpec, TableStore

log = logging.getLogger(__name__)

RUNS_PER_BATCH = 32

_SCORING_SCHEMA = "model_name string, reg_alpha double, l1_ratio double, risk_alpha double, corr_lambda double, top_m int"
_SCORING_OPTIONS = (
    "model_name",
    "reg_alpha",
    "l1_ratio",
    "risk_alpha",
    "corr_lambda",
    "top_m",
    "hurdle",
)
_PARAMETER_SCHEMA = (
    f"start_date date, end_date date, hub string, list_name string, {_SCORING_SCHEMA}"
)
_OUTCOME_SCHEMA = "top3 array<string>, objective double, hurdle double"

RESULTS = TableSpec("results", f"run_id bigint, status string, {_OUTCOME_SCHEMA}")
SELECTIONS = TableSpec(
    "selections",
    f"run_id bigint, {_OUTCOME_SCHEMA}, {_PARAMETER_SCHEMA}",
    file_format="json",
)


@dataclass(frozen=True)
class Scope:
    """Filters that select a run's input prices. All points are included if ``list_name`` is None."""

    start_date: date
    end_date: date
    hub: str
    list_name: str | None


@dataclass(frozen=True)
class Run:
    run_id: int
    scope: Scope
    options: SelectionOptions


def run_batch(
    requests_df: DataFrame,
    reports_df: DataFrame,
    list_lines_df: DataFrame,
    output: str,
    runs_per_wave: int = RUNS_PER_BATCH,
) -> DataFrame:
    """Execute the requests that have no result under ``output`` yet, and return all results.

    A run's ``status`` is ``ok``, ``bad_options``, ``no_hub``, ``zero_cadence`` or ``too_few``.
    Successful runs are also written, with their parameters, to the JSON table ``selections``.
    """
    spark = requests_df.sparkSession
    store = TableStore(spark, output)
    names = read_lines(list_lines_df).select("list_name", POINT)
    while (
        batch := requests_df.join(store.read(RESULTS), "run_id", "left_anti")
        .orderBy("run_id")
        .take(runs_per_wave)
    ):
        runs, rejected_ids = _validate_requests(batch, names)
        rejected_records = [
            {"run_id": run_id, "status": "bad_options"} for run_id in rejected_ids
        ]
        results_df = parameter_table(spark, rejected_records, RESULTS.schema)
        with store.transaction():
            if runs:
                outcomes_df = stage(_execute_runs(runs, reports_df, names))
                store.append(SELECTIONS, outcomes_df.filter("status = 'ok'"))
                results_df = results_df.unionByName(
                    outcomes_df.select(results_df.columns)
                )
            store.append(RESULTS, results_df)
    return store.read(RESULTS)


def _validate_requests(
    batch: Sequence[Row], names: DataFrame
) -> tuple[list[Run], list[int]]:
    """Validate a batch of requests and return the valid runs and the rejected run IDs."""
    requested_lists_df = names.filter(
        col("list_name").isin([request.list_name for request in batch])
    )
    list_sizes = dict(
        requested_lists_df.groupBy("list_name").agg(count(POINT)).collect()
    )
    runs, rejected_ids = [], []
    for request in batch:
        try:
            runs.append(_parse_request(request, list_sizes))
        except InvalidOptionsError as error:
            log.warning("Run %d is refused: %s", request.run_id, error)
            rejected_ids.append(request.run_id)
    return runs, rejected_ids


def _parse_request(request: Row, list_sizes: dict[str, int]) -> Run:
    overrides = {
        name: request[name]
        for name in ("hub", *_SCORING_OPTIONS)
        if request[name] is not None
    }
    options = SelectionOptions(**overrides)
    if request.start_date > request.end_date:
        raise InvalidOptionsError("start_date lies after end_date.")
    if request.list_name is not None and request.list_name not in list_sizes:
        raise InvalidOptionsError(f"There is no list {request.list_name!r}.")
    list_name = request.list_name if list_sizes.get(request.list_name) else None
    return Run(
        request.run_id,
        Scope(request.start_date, request.end_date, options.hub, list_name),
        options,
    )


def _execute_runs(
    runs: Sequence[Run], reports_df: DataFrame, names: DataFrame
) -> DataFrame:
    """Execute a batch and return one row per run with its parameters, status and outcome."""
    scopes = list(dict.fromkeys(run.scope for run in runs))
    records = [
        {
            "scope": scopes.index(run.scope),
            "run": {"run_id": run.run_id, **asdict(run.scope), **asdict(run.options)},
        }
        for run in runs
    ]
    schema = f"scope int, run struct<run_id bigint, {_PARAMETER_SCHEMA}, hurdle double>"
    batch_df = parameter_table(reports_df.sparkSession, records, schema)
    hub = get(lit([scope.hub for scope in scopes]), "scope")
    studies = study.Studies(
        SelectionOptions(top_m=max(run.options.top_m for run in runs)),
        by=("scope", "run"),
        varying={name: col(f"run.{name}") for name in _SCORING_OPTIONS},
    )

    scope_ids_with_hub = _scopes_with_hub(scopes, reports_df)
    with _panel_by_scope(scopes, reports_df, names, scope_ids_with_hub) as panel:
        cadence_df = stage(infer_cadence(panel))
        measures = study.measure_studies(panel, hub, cadence_df)
        # Safe to broadcast: a batch has at most ``runs_per_wave`` rows.
        features_df, monthly_df = (
            df.join(broadcast(batch_df), "scope")
            for df in (measures.features, measures.monthly)
        )
        scores = study.score_points(features_df, monthly_df, studies)
        selections_df = study.choose_sites(
            scores.scorecard,
            study.rho_from_prices(panel.rows, hub, ("scope",)),
            studies,
        )

    status = (
        when(~col("scope").isin(scope_ids_with_hub), "no_hub")
        .when(isnull("window_rows"), "zero_cadence")
        .when(isnull("top3"), "too_few")
        .otherwise("ok")
    )
    return (
        batch_df.join(cadence_df, "scope", "left")
        .join(selections_df, list(studies.by), "left")
        .withColumn("run", col("run").dropFields("hurdle"))
        .select("run.*", status.alias("status"), "top3", "objective", "hurdle")
    )


def _scopes_with_hub(scopes: Sequence[Scope], reports_df: DataFrame) -> list[int]:
    """Return the indices of scopes with a hub price in their date range. Only hub rows are parsed."""
    min_date = min(scope.start_date for scope in scopes)
    max_date = max(scope.end_date for scope in scopes)
    prices_df = normalize_prices(
        scan_price_report(reports_df, min_date, max_date), keep=["deliverydate"]
    )
    has_hub_exprs = (
        bool_or(
            (col(POINT) == scope.hub)
            & col("deliverydate").between(scope.start_date, scope.end_date)
        )
        for scope in scopes
    )
    has_hub = (
        prices_df.filter(col(POINT).isin([scope.hub for scope in scopes]))
        .agg(*has_hub_exprs)
        .first()
    )
    return [scope_id for scope_id in range(len(scopes)) if has_hub[scope_id]]


@contextmanager
def _panel_by_scope(
    scopes: Sequence[Scope],
    reports_df: DataFrame,
    names: DataFrame,
    scope_ids: Sequence[int] | None = None,
) -> Iterator[OrderedSeries]:
    """Yield a panel with one row per price and matching ``scope``, limited to ``scope_ids`` if given.

    Each price is scanned, shuffled and cached only once, then exploded by scope within its point's partition.
    """
    min_date = min(scope.start_date for scope in scopes)
    max_date = max(scope.end_date for scope in scopes)
    raw_df = scan_price_report(reports_df, min_date, max_date)
    requested_lists_df = names.filter(
        col("list_name").isin([scope.list_name for scope in scopes])
    )
    memberships_df = broadcast_if_small(
        requested_lists_df.groupBy(POINT).agg(collect_set("list_name").alias("lists"))
    )

    def build_scope_filter(scope: Scope) -> Column:
        in_date_range = col("deliverydate").between(scope.start_date, scope.end_date)
        if scope.list_name is None:
            return in_date_range
        return in_date_range & (
            (col(POINT) == scope.hub) | array_contains("lists", scope.list_name)
        )

    scope_filters = [
        build_scope_filter(scope) & (scope_ids is None or i in scope_ids)
        for i, scope in enumerate(scopes)
    ]
    matching_ids = array(
        *(when(in_scope, i) for i, in_scope in enumerate(scope_filters))
    )
    prices_df = normalize_prices(raw_df, keep=["deliverydate"])
    filtered_df = (
        prices_df.join(memberships_df, POINT, "left")
        .filter(reduce(or_, scope_filters))
        .select(prices_df.columns)
    )
    with OrderedSeries.of(
        filtered_df, [POINT], ["ts", "seq"], row_positions(raw_df)
    ).cached() as panel:
        exploded_df = panel.rows.join(memberships_df, POINT, "left").withColumn(
            "scope", explode(matching_ids)
        )
        yield replace(
            panel,
            rows=exploded_df.dropna(subset="scope").drop("lists", "deliverydate"),
            keys=(POINT, "scope"),
        )
