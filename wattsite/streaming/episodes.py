"""Incremental updates to the spike episodes table. A late-arriving price may extend or split an episode.

The state for each hour holds only its count of non-spike prices and the runs at its boundaries,
since no other run can continue into another hour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
)

from wattsite.market import POINT
from wattsite.operators.exposure import spike_episodes
from wattsite.operators.panel import price_panel
from wattsite.operators.staging import stage
from wattsite.plans import history
from wattsite.plans.history import POINT_HOUR
from wattsite.sources.store import TableSpec, TableStore

_RUN_FIELDS = (
    "calm_before",
    "first_seq",
    "start_ts",
    "end_ts",
    "length_rows",
    "peak_price",
)
_EPISODE_STATS_SCHEMA = "start_ts timestamp_ntz, end_ts timestamp_ntz, length_rows bigint, peak_price double"

EPISODES = TableSpec(
    "episodes",
    f"first_message_id bigint, settlement_point string, {_EPISODE_STATS_SCHEMA}, is_open boolean",
    "CAST(start_ts AS DATE)",
)
RUN_DAYS = TableSpec(
    "run_days",
    f"""settlement_point string, price_date date, calm_rows bigint,
    hours array<struct<
        hour int, calm_rows bigint, runs array<struct<calm_before bigint, first_seq bigint, {_EPISODE_STATS_SCHEMA}>>
    >>""",
    "price_date",
)


def refresh_episodes(store: TableStore, new_prices: DataFrame, threshold: int) -> None:
    """Update ``episodes`` for rows just appended to ``prices``, rewriting only the changed date partitions."""
    changed_hours = stage(history.with_hour(new_prices).select(POINT_HOUR).distinct())
    prices = history.prices_of_hours(store, changed_hours)
    non_spike_counts = stage(
        prices.groupBy(POINT_HOUR).agg(
            count_if(col("price") <= threshold).alias("calm_rows")
        )
    )
    runs = stage(
        spike_episodes(price_panel(prices, POINT_HOUR[1:]), [threshold]).select(
            *POINT_HOUR, *_RUN_FIELDS
        )
    )

    # Episodes truncated at the edge of this range lie beyond a non-spike price, so the update does not affect them.
    context_hours = stage(
        history.hours_around(store, RUN_DAYS, changed_hours, "calm_rows", 1)
    )
    unchanged_hours = context_hours.join(changed_hours, POINT_HOUR, "left_anti")
    new_episodes = _merge_adjacent_runs(
        unchanged_hours.drop("runs").union(non_spike_counts),
        _explode_runs(unchanged_hours).union(runs),
    )
    stored_episodes = store.read_near(
        EPISODES, changed_hours.selectExpr("price_date AS start_ts")
    )
    old_episodes = _filter_by_start_hour(
        _merge_adjacent_runs(context_hours, _explode_runs(context_hours)),
        changed_hours,
        "left_anti",
    ).union(_filter_by_start_hour(stored_episodes, changed_hours, "left_semi"))
    _write_episode_changes(store, old_episodes, new_episodes)

    boundary_runs = (
        runs.join(non_spike_counts, POINT_HOUR)
        .filter("calm_before IN (0, calm_rows)")
        .groupBy(POINT_HOUR)
    )
    hourly_state = non_spike_counts.join(
        boundary_runs.agg(collect_list(struct(*_RUN_FIELDS)).alias("runs")),
        POINT_HOUR,
        "left",
    )
    history.revise_days(store, RUN_DAYS, hourly_state, [history.day_total("calm_rows")])


def _explode_runs(hourly_state: DataFrame) -> DataFrame:
    return hourly_state.select(*POINT_HOUR, inline("runs"))


def _filter_by_start_hour(episodes: DataFrame, hours: DataFrame, how: str) -> DataFrame:
    with_start_hour = history.with_hour(episodes.withColumn("ts", col("start_ts")))
    return with_start_hour.join(hours, POINT_HOUR, how).select(episodes.columns)


def _merge_adjacent_runs(non_spike_counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge runs across hours into one episode when no non-spike price separates them."""
    point_window = Window.partitionBy(POINT)
    offsets = non_spike_counts.select(
        *POINT_HOUR,
        (
            F.sum("calm_rows").over(point_window.orderBy("price_date", "hour"))
            - col("calm_rows")
        ).alias("calm_earlier"),
        F.sum("calm_rows").over(point_window).alias("calm_total"),
    )
    offset_runs = runs.join(offsets, POINT_HOUR).withColumn(
        "calm_before", expr("calm_earlier + calm_before")
    )
    episodes = offset_runs.groupBy(POINT, "calm_before").agg(
        min_by("first_seq", "start_ts").alias("first_message_id"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("length_rows").alias("length_rows"),
        F.max("peak_price").alias("peak_price"),
        bool_or(expr("calm_before = calm_total")).alias("is_open"),
    )
    return episodes.select("first_message_id", POINT, *_RUN_FIELDS[2:], "is_open")


def _write_episode_changes(
    store: TableStore, old_episodes: DataFrame, new_episodes: DataFrame
) -> None:
    versions = old_episodes.withColumn("change", lit(-1)).union(
        new_episodes.withColumn("change", lit(1))
    )
    changes = stage(
        versions.groupBy(new_episodes.columns)
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
    if changed_dates := store.partitions_of(EPISODES, changes):
        unchanged_episodes = store.read(EPISODES, changed_dates).join(
            changes, "first_message_id", "left_anti"
        )
        store.replace(
            EPISODES,
            unchanged_episodes.union(changes.filter("change > 0").drop("change")),
            changed_dates,
        )
