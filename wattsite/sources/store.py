"""Atomic, crash-safe output publishing and table updates.

Plain files have no transactions, and overwriting them deletes the old data before the new data is
durable. Spark therefore always writes to a new directory, and a small numbered commit file records
which directories are current. Readers use the latest commit and never see a partial update. This
module never deletes files. Only one writer per root is supported at a time.
"""

import json
import uuid
from collections import ChainMap
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wattsite.operators.staging import parameter_table
from wattsite.sources.files import HadoopPath

# Number of append directories in a partition that triggers compaction. The result is not compacted again.
_APPENDS_PER_MERGE = 16
# Interval between commits that store a full snapshot. Other commits store only deltas.
_COMMITS_PER_SNAPSHOT = 64


class CommitLog:
    """A dictionary persisted as numbered commit files under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._files = HadoopPath(spark, f"{root}/_commits")
        commit_files = [name for name in self._files.names() if name.endswith(".json")]
        self._number = (
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )
        self.entries: dict = {}
        for name in commit_files[-1 - (self._number - 1) % _COMMITS_PER_SNAPSHOT :]:
            self.entries |= json.loads(self._files.read(name))

    def commit(self, changes: dict) -> None:
        payload = (
            changes if self._number % _COMMITS_PER_SNAPSHOT else self.entries | changes
        )
        self._files.create(f"{self._number + 1:010d}.json", json.dumps(payload))
        self._number += 1
        self.entries |= changes


@contextmanager
def publish(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new output directory for a run and commit it as current if the block succeeds."""
    run_name = _make_unique_name("run")
    yield f"{root}/{run_name}"
    CommitLog(spark, root).commit({"folder": run_name})


def publish_table(rows: DataFrame, root: str) -> DataFrame:
    """Publish the rows as Parquet, replacing the previous version, and read them back."""
    with publish(rows.sparkSession, root) as output_dir:
        rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def published(spark: SparkSession, root: str) -> str:
    """Return the output directory of the latest successful run under ``root``."""
    if run_name := CommitLog(spark, root).entries.get("folder"):
        return f"{root}/{run_name}"
    raise FileNotFoundError(f"No run has finished under {root}.")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``partition`` is a SQL expression for a row's date or month; files are sorted by ``order``."""

    name: str
    schema: str
    partition: str = "'all'"
    file_format: str = "parquet"
    order: tuple[str, ...] = ()


class TableStore:
    """A transactional store for a job's tables. An update writes only the affected partitions.

    ``notes`` maps each ``table/partition`` to its directories. Jobs may store progress metadata under other keys.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = root
        self._log = CommitLog(spark, root)
        self.notes = ChainMap({}, self._log.entries)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically. Reads inside the block see its uncommitted changes."""
        try:
            yield
            self._log.commit(self.notes.maps[0])
        finally:
            self.notes.maps[0] = {}

    def partitions(self, table: TableSpec) -> list[str]:
        """Return the table's non-empty partitions."""
        prefix = f"{table.name}/"
        return [
            key.removeprefix(prefix)
            for key in self.notes
            if key.startswith(prefix) and self.notes[key]
        ]

    def partitions_of(self, table: TableSpec, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``. Their number is bounded by the date range."""
        return list(self.partition_sizes(table, rows))

    def partition_sizes(self, table: TableSpec, rows: DataFrame) -> dict[str, int]:
        """Count the given rows per table partition."""
        counts = rows.groupBy(expr(table.partition).alias("part")).count()
        return dict(counts.selectExpr("string(part)", "count").collect())

    def read(
        self, table: TableSpec, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the current version of the table, optionally pruned to the given partitions."""
        return self._scan(
            table,
            self._folders(
                table, self.partitions(table) if partitions is None else partitions
            ),
        )

    def read_near(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Read only the table partitions that ``rows`` belong to."""
        return self.read(
            table, self.partitions_of(table, rows) if self.partitions(table) else []
        )

    def append(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Append rows to the table and read them back from storage."""
        partition_dirs = self._write(table, rows, "append")
        to_compact = [
            part
            for part in partition_dirs
            if len(self._folders(table, [part], "append")) >= _APPENDS_PER_MERGE
        ]
        if to_compact:
            compacted_dirs = self._write(
                table,
                self._scan(table, self._folders(table, to_compact, "append")),
                "write",
            )
            for part, path in compacted_dirs.items():
                self.notes[f"{table.name}/{part}"] = [
                    *self._folders(table, [part], "write"),
                    path,
                ]
        for part, path in partition_dirs.items():
            self.notes[f"{table.name}/{part}"] = [*self._folders(table, [part]), path]
        return self._scan(table, list(partition_dirs.values()))

    def replace(
        self,
        table: TableSpec,
        rows: DataFrame,
        partitions: Iterable[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``partitions``.

        ``rebalance`` is unnecessary if the rows are already repartitioned by the table's partition key.
        """
        partition_dirs = self._write(table, rows, "write", rebalance)
        for part in {*partitions, *partition_dirs}:
            self.notes[f"{table.name}/{part}"] = (
                [partition_dirs[part]] if part in partition_dirs else []
            )

    def superseded(self, table: TableSpec) -> list[str]:
        """Return the table's unreferenced directories, which are safe to delete between runs."""
        active_dirs = {
            path.rpartition("/")[0]
            for path in self._folders(table, self.partitions(table))
        }
        all_dirs = (
            f"{table.name}/{name}"
            for name in HadoopPath(self.spark, f"{self._root}/{table.name}").names()
        )
        return [f"{self._root}/{path}" for path in all_dirs if path not in active_dirs]

    def _folders(
        self, table: TableSpec, partitions: Iterable[str], kind: str = ""
    ) -> list[str]:
        paths = (
            path
            for part in partitions
            for path in self.notes.get(f"{table.name}/{part}", [])
        )
        return [path for path in paths if path.startswith(f"{table.name}/{kind}")]

    def _scan(self, table: TableSpec, paths: list[str]) -> DataFrame:
        if not paths:
            return parameter_table(self.spark, [], table.schema).limit(0)
        return self.spark.read.load(
            [f"{self._root}/{path}" for path in paths], table.file_format, table.schema
        )

    def _write(
        self, table: TableSpec, rows: DataFrame, kind: str, rebalance: bool = True
    ) -> dict[str, str]:
        """Write the rows to a new directory and return a mapping of partition value to subdirectory."""
        output_dir = f"{table.name}/{_make_unique_name(kind)}"
        fields = StructType.fromDDL(table.schema)
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        ]
        typed_rows = rows.selectExpr(*cast_exprs, f"{table.partition} AS part")
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        balanced_rows = (
            typed_rows.hint("rebalance", "part") if rebalance else typed_rows
        )
        sorted_rows = balanced_rows.sortWithinPartitions("part", *table.order)
        sorted_rows.write.save(
            f"{self._root}/{output_dir}", table.file_format, partitionBy="part"
        )
        names = HadoopPath(self.spark, f"{self._root}/{output_dir}").names()
        return {
            name.removeprefix("part="): f"{output_dir}/{name}"
            for name in names
            if name.startswith("part=")
        }


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
