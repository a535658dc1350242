"""Lake tables stored as plain files under ``<root>/<layer>/<name>``, with atomic writes.

Each write goes to a hidden staging directory, which is then renamed to ``commit-<number>``. Readers
never see a partial write, and a streaming job that uses micro-batch IDs as commit numbers can
replay a batch idempotently. Nothing is ever overwritten or deleted.

This requires one writer per table, a plain file format and atomic directory renames. Lakes without
such a format or atomic renames reject commits and use the tables in ``sources.plain`` instead.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, spark_partition_id

from tillflow.filesystem import Folder
from tillflow.schemas import Columns, to_ddl
from tillflow.sources.files import NO_AGE_LIMIT, FileSource
from tillflow.sources.formats import is_file_format

_COMMIT_PREFIX = "commit-"
_PARTITION = "part"
_WRITERS_PER_PARTITION = 8

# Metadata log of Spark's streaming file sink. If it exists, readers see only the files it lists.
_SINK_METADATA_DIR = "_spark_metadata"


@dataclass(frozen=True)
class Lake:
    """A data lake's root directory and table format.

    ``object_store`` marks directory renames as unsafe. By default it is inferred from the URI scheme.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    object_store: bool | None = None

    @cached_property
    def holds_files(self) -> bool:
        """Whether the format is a plain file format. Raises ``ValueError`` if it is not installed."""
        return is_file_format(self.spark, self.format)

    @cached_property
    def takes_commits(self) -> bool:
        """Whether writes can be committed with an atomic directory rename."""
        if self.object_store is None:
            return (
                self.holds_files and Folder(self.spark, self.root).renames_atomically()
            )
        return self.holds_files and not self.object_store


@dataclass(frozen=True)
class Table:
    """Base class for lake tables, with a location, a schema and numbered commits."""

    lake: Lake
    layer: str
    name: str
    columns: Columns

    @property
    def path(self) -> str:
        """The table's data directory."""
        return f"{self.lake.root}/{self.layer}/{self.name}"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that writes this table."""
        return f"{self.lake.root}/checkpoints/{self.layer}/{self.name}"

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.lake.spark, self.path)

    def commits(self, before: int | None = None) -> list[int]:
        """Return completed commit numbers in ascending order, optionally only below ``before``."""
        names = (
            name for name in self._folder.names() if name.startswith(_COMMIT_PREFIX)
        )
        numbers = (int(name.removeprefix(_COMMIT_PREFIX)) for name in names)
        return [number for number in numbers if before is None or number < before]

    def check_resumable(self) -> None:
        """Raise ``RuntimeError`` if the table has data but no checkpoint.

        A new stream's batch IDs would restart at 0 and be mistaken for already committed batches.
        """
        has_data = self.commits() or self._folder.names(_SINK_METADATA_DIR)
        if has_data and not Folder(self.lake.spark, self.checkpoint).names():
            raise RuntimeError(
                f"{self.path} holds data, but {self.checkpoint} is missing"
            )

    def shaped(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast columns to match the table schema, followed by ``extra_cols``."""
        casts = (
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return df.selectExpr(*casts, *extra_cols)

    def _commit(self, df: DataFrame, number: int | None, *partition_by: str) -> None:
        if not self.lake.takes_commits:
            raise RuntimeError(
                f"{self.path} needs plain files and atomic renames of folders"
            )
        existing_commits = self.commits()
        if number is None:
            number = existing_commits[-1] + 1 if existing_commits else 0
        elif number in existing_commits:
            return
        staging_dir = f"_attempt-{uuid.uuid4().hex}"
        writer = self.shaped(df, *partition_by).write.partitionBy(*partition_by)
        writer.save(f"{self.path}/{staging_dir}", self.lake.format)
        self._folder.rename(staging_dir, _commit_name(number))

    def _load(self, folders: Sequence[str]) -> DataFrame:
        spark = self.lake.spark
        if not folders:
            null_cols = (
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns.items()
            )
            return spark.range(0).selectExpr(*null_cols).limit(0)
        return self._read_paths([f"{self.path}/{folder}" for folder in folders])

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        reader = self.lake.spark.read
        return reader.load(
            list(paths),
            self.lake.format,
            to_ddl(self.columns),
            recursiveFileLookup=True,
        )


def _commit_name(number: int) -> str:
    return f"{_COMMIT_PREFIX}{number:010d}"


class AppendTable(Table, FileSource):
    """An append-only table, written by either ``append`` or Spark's streaming file sink."""

    def append(
        self,
        df: DataFrame,
        number: int | None = None,
        sort_by: str = "",
        apart: Column | None = None,
    ) -> None:
        """Append the rows as the next commit, or as commit ``number`` unless it already exists.

        With ``sort_by``, files are sorted by that column to enable data skipping on range reads.
        Rows matching ``apart`` (by default, those with a null sort key) then go to separate files.
        """
        if _SINK_METADATA_DIR in self._folder.names():
            raise RuntimeError(
                f"{self.path} belongs to a stream, which would hide these rows"
            )
        if not sort_by:
            return self._commit(df, number)
        flagged_df = df.withColumn(
            _PARTITION, isnull(sort_by) if apart is None else apart
        )
        return self._commit(
            flagged_df.sortWithinPartitions(_PARTITION, sort_by), number, _PARTITION
        )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._load([""] if self._folder.names() else [])

    def read_commits(self, numbers: Sequence[int]) -> DataFrame:
        """Read the rows added by the given commits."""
        return self._load([_commit_name(number) for number in numbers])

    def stream(self) -> DataFrame:
        """Read existing and future rows as a stream."""
        self._folder.create()
        return self.lake.spark.readStream.load(
            self.path,
            self.lake.format,
            to_ddl(self.columns),
            recursiveFileLookup=True,
            **NO_AGE_LIMIT,
        )


class SnapshotTable(Table):
    """A table where each write is a full snapshot that replaces the previous one."""

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Write the rows as the next version, or as version ``number`` unless it already exists."""
        self._commit(df, number)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding commit ``before``."""
        return self._load(
            [_commit_name(number) for number in self.commits(before)[-1:]]
        )

    def superseded(self) -> list[str]:
        """Return snapshot directories that are safe to delete.

        The second-latest snapshot is retained because a replay still needs it.
        """
        return [f"{self.path}/{_commit_name(number)}" for number in self.commits()[:-2]]


class PartitionedTable(Table):
    """A table with dynamic partition overwrite: a write replaces only the partitions it contains."""

    def replace_partitions(self, df: DataFrame, partition_expr: Column) -> None:
        """Replace the partitions present in ``df`` in a single commit.

        Salting spreads each partition over a few tasks, avoiding both a single-task bottleneck and
        a small file from every task. The rebalance hint further splits oversized tasks.
        """
        salt = spark_partition_id() % _WRITERS_PER_PARTITION
        salted_df = df.withColumns(
            {_PARTITION: partition_expr.cast("string"), "_salt": salt}
        )
        self._commit(salted_df.hint("rebalance", _PARTITION, "_salt"), None, _PARTITION)

    def _versions(self, before: int | None = None) -> list[tuple[str, str]]:
        return [
            (name.removeprefix(f"{_PARTITION}="), f"{commit}/{name}")
            for commit in map(_commit_name, self.commits(before))
            for name in self._folder.names(commit)
            if name.startswith(f"{_PARTITION}=")
        ]

    def read(
        self, partitions: Collection | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or the given partitions, optionally as they were prior to commit ``before``."""
        latest_folders = dict(self._versions(before))
        selected = latest_folders if partitions is None else set(map(str, partitions))
        return self._load(
            [folder for value, folder in latest_folders.items() if value in selected]
        )

    def superseded(self) -> list[str]:
        """Return the directories of replaced partitions, which are safe to delete."""
        versions = self._versions()
        latest_folders = set(dict(versions).values())
        return [
            f"{self.path}/{folder}"
            for _, folder in versions
            if folder not in latest_folders
        ]
