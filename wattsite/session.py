"""Spark session setup, library settings and the shared scratch directory."""

import tempfile
import uuid

from pyspark.sql import SparkSession

from wattsite.errors import SitingError

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maximum rows in an uncompressed CSV archive of raw data; larger archives are compressed.
PLAIN_ARCHIVE_ROWS = "spark.wattsite.plainArchiveRows"
# Maximum rows per key that one task may sort; larger keys are split across tasks.
TASK_ROWS = "spark.wattsite.taskRows"
# Target rows per partition of cached series.
PARTITION_ROWS = "spark.wattsite.partitionRows"
# Maximum measured table size for a broadcast join; larger tables use a shuffle join.
BROADCAST_BYTES = "spark.wattsite.broadcastBytes"
# Tile dimensions for the correlation matrix, in points and timestamps.
TILE_POINTS = "spark.wattsite.tilePoints"
TILE_TIMES = "spark.wattsite.tileTimes"
# Target bytes of packed basis per tile. A task holds one tile in memory, so long histories need more tiles.
TILE_BYTES = "spark.wattsite.tileBytes"

# Spark holds several off-heap copies of each Arrow batch it sends to Python.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 5 * 1024 * 1024

_DEFAULTS = {
    PLAIN_ARCHIVE_ROWS: 2_000_000,
    TASK_ROWS: 200_000,
    PARTITION_ROWS: 2_000_000,
    BROADCAST_BYTES: 32 * 1024 * 1024,
    TILE_POINTS: 512,
    TILE_TIMES: 1024,
    TILE_BYTES: 256 * 1024 * 1024,
}


def session_builder(app_name: str = "wattsite") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Price files compress well, so even small files benefit from being split across tasks.
            "spark.sql.files.openCostInBytes": "1m",
            # A selection run generates several hundred small classes; the default codegen cache holds 100.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless a limit is already configured."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which also holds the session's checkpoints.

    It is configured by ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise SitingError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="wattsite-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/wattsite/{prefix}-{uuid.uuid4().hex}"
