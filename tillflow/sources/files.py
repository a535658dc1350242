"""File-based sources and input tables written by external systems."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillflow.filesystem import Folder
from tillflow.sources.progress import CheckpointProgress

# Spark's file source skips files that are a week older than the newest one it has seen.
# Late-arriving files keep their original modification time when copied and must still be read.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}


class FileBatch(NamedTuple):
    """A batch of source files and the rows they contain."""

    files: list[str]
    rows: DataFrame


class FileSource(ABC):
    """An append-only source of immutable files."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all current rows as a batch."""

    @abstractmethod
    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the rows from the given paths."""

    def beyond(self, known_files: Iterable[str]) -> FileBatch:
        """Return the files not in ``known_files`` and their rows, without opening known files."""
        all_rows = self.read()
        known_uris = set(map(urlsplit, known_files))
        new_files = sorted(
            file for file in all_rows.inputFiles() if urlsplit(file) not in known_uris
        )
        if not known_uris or not new_files:
            return FileBatch(new_files, all_rows.limit(0) if known_uris else all_rows)
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in new_files
        ]
        return FileBatch(new_files, self._read_paths(escaped_paths))

    def unread(self, progress: CheckpointProgress) -> DataFrame | None:
        """Return the rows that a stream reading this source has not yet processed."""
        return self.beyond(progress.files()).rows


def single_file_glob(path: str) -> str:
    """Return a glob for one file, as the streaming file source only accepts directories and globs."""
    parent, slash, name = path.rpartition("/")
    return f"{parent}{slash}{{{name}}}"


@dataclass(frozen=True)
class FileTable(FileSource):
    """A file or directory of files in a self-describing format."""

    spark: SparkSession
    path: str
    format: str = "parquet"

    def read(self) -> DataFrame:
        """Read a snapshot of the table."""
        return self._read_paths([self.path])

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.load(list(paths), self.format)

    def stream(self) -> DataFrame:
        """Read the table as a stream, processing each file once."""
        is_file = Folder(self.spark, self.path).is_file()
        path = single_file_glob(self.path) if is_file else self.path
        return self.spark.readStream.load(
            path, self.format, self.read().schema, **NO_AGE_LIMIT
        )
