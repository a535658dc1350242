"""Lake tables stored in their format's native layout, and object store bucket configuration."""

from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import Columns, to_ddl
from tillflow.sources.files import NO_AGE_LIMIT, FileBatch
from tillflow.sources.lake import AppendTable, Lake
from tillflow.sources.progress import CheckpointProgress

BUCKET_PREFIX = "spark.tillflow.bucket."

# Maps bucket settings to Hadoop S3A connector options.
_ACCESS_OPTIONS = {
    "endpoint": "endpoint",
    "accessKey": "access.key",
    "secretKey": "secret.key",
    "pathStyle": "path.style.access",
}


class PlainTable(AppendTable):
    """An append-only table that any reader of its format can load by path.

    A single stream writes it through the format's native sink. Plain file formats use Spark's file
    sink, which commits each micro-batch with one log file and needs no directory renames.
    """

    def append(self, df: DataFrame, *_, **__) -> None:
        """Raise ``RuntimeError``, as only the table's stream may write to it."""
        raise RuntimeError(f"{self.path} is written by its stream only")

    def read(self) -> DataFrame:
        """Read all committed rows."""
        if not self._folder.names():
            return self._load([])
        return self.lake.spark.read.load(
            self.path, self.lake.format, **self._file_options()
        )

    def stream(self) -> DataFrame:
        """Read existing and future rows as a stream."""
        self._folder.create()
        return self.lake.spark.readStream.load(
            self.path, self.lake.format, **self._file_options()
        )

    def beyond(self, known_files: Iterable[str]) -> FileBatch:
        """Return the files not in ``known_files`` and their rows.

        Only plain file formats are supported, because other formats may rewrite their files.
        """
        if not self.lake.holds_files:
            raise RuntimeError(f"the files of {self.path} do not tell what is new")
        return super().beyond(known_files)

    def unread(self, progress: CheckpointProgress) -> DataFrame | None:
        """Return a stream's unprocessed rows, or None if the format is not a plain file format."""
        return super().unread(progress) if self.lake.holds_files else None

    def _file_options(self) -> dict[str, str]:
        """Return reader options. Plain file formats need an explicit schema; others reject one."""
        return (
            {"schema": to_ddl(self.columns), **NO_AGE_LIMIT}
            if self.lake.holds_files
            else {}
        )


def open_sink_table(lake: Lake, layer: str, name: str, columns: Columns) -> AppendTable:
    """Return a stream's sink: ``AppendTable`` if the lake supports commits, else ``PlainTable``."""
    return (AppendTable if lake.takes_commits else PlainTable)(
        lake, layer, name, columns
    )


def configure_bucket(spark: SparkSession) -> str | None:
    """Configure S3A access for ``spark.tillflow.bucket.url`` and return the URL, or None if unset.

    ``endpoint``, ``accessKey``, ``secretKey`` and ``pathStyle`` under the same prefix are optional
    and apply only to that bucket.
    """
    if not (url := spark.conf.get(f"{BUCKET_PREFIX}url", None)):
        return None
    for name, option in _ACCESS_OPTIONS.items():
        if value := spark.conf.get(BUCKET_PREFIX + name, None):
            spark.conf.set(f"fs.s3a.bucket.{urlsplit(url).netloc}.{option}", value)
    return url.rstrip("/")
