"""Checkpoint and cache intermediate results, and choose join strategies from their measured size."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_json, inline, lit, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wattsite.session import BROADCAST_BYTES, get_setting, get_shared_dir

_WORD_BYTES = 8


class Size(NamedTuple):
    """A DataFrame's row count and estimated in-memory size in bytes."""

    rows: int
    bytes: int


_staged_sizes: WeakKeyDictionary[DataFrame, Size] = WeakKeyDictionary()


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so it is computed once and survives executor loss.

    The same job records its size, so calling ``size_of`` on the result triggers no extra job.
    """
    if df in _staged_sizes:
        return df
    spark = df.sparkSession
    get_shared_dir(spark)
    observed_df = df.observe("size", *_size_aggregates(df))
    # Re-alias the columns so the result can be joined back to its source without ambiguity.
    staged_df = observed_df.checkpoint().toDF(*df.columns)
    # An ``Observation`` would wait for a listener event, which a busy cluster may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("size")
    size = Size(metrics.getLong(0), metrics.getLong(1))
    _staged_sizes[staged_df] = size
    return staged_df


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a large DataFrame on the executors during a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def release_cache_shuffles(df: DataFrame) -> None:
    """Delete the shuffle files of a fully materialized cache. Recovering lost partitions then reruns the shuffle.

    Spark would otherwise retain those files, a second copy of the data, for the lifetime of the cache.
    """
    cache = (
        df.sparkSession._jsparkSession.sharedState()
        .cacheManager()
        .lookupCachedData(df._jdf)
    )
    if cache.isDefined():
        cache.get().cachedRepresentation().cacheBuilder().cachedColumnBuffers().cleanShuffleDependencies(
            True
        )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each job's shuffle files on completion instead of at the next JVM garbage collection.

    For steps whose result is staged or collected, this limits disk usage to that of the largest step.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def size_of(df: DataFrame) -> Size:
    """Return the size of a DataFrame. Triggers a Spark job unless the DataFrame was returned by ``stage``."""
    return _staged_sizes.get(df) or Size(*df.agg(*_size_aggregates(df)).first())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's measured size is within the broadcast threshold."""
    return size_of(df).bytes <= get_setting(df.sparkSession, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Stage one side of a join, and add a broadcast hint if it is within the broadcast threshold.

    Larger DataFrames get a sort-merge join hint, so adaptive query execution can split skewed partitions.
    """
    staged_df = stage(df)
    return (
        broadcast(staged_df) if fits_broadcast(staged_df) else staged_df.hint("merge")
    )


def attach_study_columns(
    df: DataFrame, study_df: DataFrame, study_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``study_df``, which has one row per study, to every row of the matching study.

    Without ``study_keys`` there is only one study, so a scalar subquery replaces the join.
    """
    if study_keys:
        return df.join(broadcast_if_small(study_df), list(study_keys))
    study_values = study_df.select(struct("*")).scalar()
    return (
        df.withColumn("attached", study_values)
        .select("*", "attached.*")
        .drop("attached")
    )


def parameter_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from a short list of job parameters, embedded in the query plan as a literal."""
    records_json = json.dumps(list(records), default=str)
    parsed_records = from_json(lit(records_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed_records))


def run_in_parallel(spark: SparkSession, *steps: Callable) -> list:
    """Submit the Spark jobs of independent steps concurrently, and return their results in order.

    If several steps fail, the first exception in argument order is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _size_aggregates(df: DataFrame) -> list[Column]:
    row_bytes_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return [
        F.expr("count(*) AS row_count"),
        F.expr(f"coalesce(sum({_WORD_BYTES}L + {row_bytes_sql}), 0) AS bytes"),
    ]


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size: one word plus any variable-length content."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case StructType():
            size_sql = " + ".join(
                _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
                for field in data_type
            )
        case ArrayType():
            size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {_byte_size_sql('item', data_type.elementType)})"
        case MapType():
            accessors = {
                "map_keys": data_type.keyType,
                "map_values": data_type.valueType,
            }
            size_sql = " + ".join(
                _byte_size_sql(f"{func}({expr})", ArrayType(dtype))
                for func, dtype in accessors.items()
            )
        case _:
            return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + coalesce({size_sql}, 0)"
