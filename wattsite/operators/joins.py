"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from wattsite.operators.staging import fits_broadcast, size_of, stage
from wattsite.session import TASK_ROWS, get_shuffle_parallelism, get_setting

_SALT = "_join_salt"
_SALTS = "_join_salts"
_KEY_HASH = "_join_key_hash"


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    The lookup table is staged, and broadcast if it is small enough. Otherwise, hot keys are salted
    across several tasks, and the lookup rows for those keys are replicated for each salt value.
    ``frequency`` optionally names a lookup column with each key's precomputed row count, which
    saves a pass over ``df``. ``how`` must be inner, left, semi or anti.
    """
    lookup = stage(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)

    key_counts = (
        lookup.select(*on, col(frequency).alias("count"))
        if frequency
        else df.groupBy(*on).count()
    )
    hot_keys = _find_hot_keys(key_counts, on)
    if not size_of(hot_keys).rows:
        return df.join(lookup, list(on), how)

    def add_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.withColumn(_KEY_HASH, xxhash64(*on))
            .join(broadcast(hot_keys), _KEY_HASH, "left")
            .fillna({_SALTS: 1})
        )

    row_hash = xxhash64(
        *(df[f"`{name}`"] for name, dtype in df.dtypes if "map<" not in dtype)
    )
    salted = (
        add_salt_count(df)
        .withColumn(_SALT, pmod(row_hash, col(_SALTS)))
        .drop(_KEY_HASH, _SALTS)
    )
    replicated = (
        add_salt_count(lookup)
        .withColumn(_SALT, expr(f"explode(sequence(0L, {_SALTS} - 1))"))
        .drop(_KEY_HASH, _SALTS)
    )
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def _find_hot_keys(key_counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that has too many rows for one task.

    Only the most frequent keys are returned, at most four per shuffle partition, so any other key
    fills less than a quarter of an average partition.
    """
    spark = key_counts.sparkSession
    rows_per_task = get_setting(spark, TASK_ROWS)
    num_partitions = get_shuffle_parallelism(spark)
    top_keys = (
        key_counts.filter(col("count") > rows_per_task)
        .orderBy(desc("count"))
        .limit(4 * num_partitions)
    )
    salt_count = least(ceil(F.max("count") / rows_per_task), lit(num_partitions))
    return stage(
        top_keys.groupBy(xxhash64(*on).alias(_KEY_HASH)).agg(salt_count.alias(_SALTS))
    )
