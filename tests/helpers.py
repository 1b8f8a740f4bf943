"""Helpers for building small test inputs and comparing results."""

import math
import random
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from wattsite import price_panel, session
from wattsite.sources.tables import SCHEMAS, get_table_path

STRESS_CONF = {
    session.TASK_ROWS: 8,
    session.BROADCAST_BYTES: -1,
    session.TILE_POINTS: 7,
    session.TILE_TIMES: 150,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

PRICE_SCHEMA = "settlement_point string, ts timestamp_ntz, seq bigint, price double"


@contextmanager
def spark_conf(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark, data, schema):
    """Create a DataFrame from tuples or dicts and a DDL schema."""
    struct = DataType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def price_rows(series, start=datetime(2025, 1, 1), minutes=15):
    """Build evenly spaced price rows from ``{point: values}``; a None value skips that interval."""
    observations = [
        (point, interval, value)
        for point, values in series.items()
        for interval, value in enumerate(values)
    ]
    return [
        (point, start + timedelta(minutes=minutes * interval), seq, float(value))
        for seq, (point, interval, value) in enumerate(observations)
        if value is not None
    ]


def make_price_df(spark, series, **time_options):
    return make_df(spark, price_rows(series, **time_options), PRICE_SCHEMA)


def make_panel(spark, series, **time_options):
    return price_panel(make_price_df(spark, series, **time_options))


def make_full_report(points, days):
    """Generate synthetic report rows for every day, point and interval, ingested the next morning."""
    rng = random.Random(5)
    start = datetime(2025, 1, 1)
    indexed_keys = enumerate(
        product(
            (start + timedelta(day) for day in range(days)),
            points,
            range(1, 25),
            range(1, 5),
        )
    )
    return [
        (
            row_id,
            day + timedelta(hours=30),
            day.date(),
            hour,
            interval,
            point,
            "RN",
            f"{rng.gauss(30, 20):.2f}",
            False,
        )
        for row_id, (day, point, hour, interval) in indexed_keys
    ]


def collect_dicts(result):
    """Collect the rows of a DataFrame or Arrow table as dicts."""
    return _as_arrow(result).to_pylist()


def rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def count_scanned_rows(spark, action):
    """Count the rows read from files by the Spark jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def count_shuffled_rows(spark, action):
    """Count the shuffle records written by the Spark jobs that ``action`` triggers."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def max_task_shuffle_read_bytes(spark, action):
    """Return the largest shuffle read, in bytes, of any task that ``action`` triggers."""
    sc = spark.sparkContext
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    status_store = sc._jsc.sc().statusStore()
    summaries = [
        status_store.taskSummary(stage.stageId(), stage.attemptId(), quantiles)
        for stage in collect_stage_metrics(spark, action)
    ]
    return max(
        summary.get().shuffleReadMetrics().readBytes().head()
        for summary in summaries
        if summary.isDefined()
    )


def collect_stage_metrics(spark, action):
    """Run ``action`` and return the metrics of each Spark stage it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def read_input_rows(folder, table_name):
    """Read an input table as a list of dicts, without Spark."""
    return pq.read_table(get_table_path(folder, table_name)).to_pylist()


def run_sql(folder, query):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(get_table_path(folder, table_name))
            )
        return connection.sql(query).to_arrow_table()


def assert_same(actual, expected, tolerance=1e-8):
    """Assert that a DataFrame or list of tuples matches ``expected`` in any row order, within a float tolerance."""
    actual = actual if isinstance(actual, list) else rows(actual)
    actual, expected = (
        sorted(map(tuple, records), key=_row_sort_key) for records in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_within_rank_error(estimate, values, level):
    sorted_values, count = sorted(values), len(values)
    min_rank = math.floor((level - 0.001) * count)
    max_rank = math.ceil((level + 0.001) * count) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1] - 1e-9
        <= estimate
        <= sorted_values[min(max_rank, count) - 1] + 1e-9
    )


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _row_sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return (
        repr(
            [value for value in row if not isinstance(value, (float, list, type(None)))]
        ),
        floats,
    )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
