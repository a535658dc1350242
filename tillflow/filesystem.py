"""Folder operations for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# URI schemes of file systems with atomic folder renames. Object stores copy file by file.
ATOMIC_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "swebhdfs")


class Folder:
    """A path whose file system is resolved from its URI scheme and the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._self = self._hadoop_path(path)
        self._fs = self._self.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(self._self, name)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._fs.isFile(self._self)

    def renames_atomically(self) -> bool:
        """Return whether the file system is known to support atomic folder renames."""
        return self._fs.getUri().getScheme() in ATOMIC_SCHEMES

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._self)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders this application created."""
        self._fs.delete(self._self, True)
        self._fs.cancelDeleteOnExit(self._self)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion on exit. Use only on folders this application created."""
        self._fs.deleteOnExit(self._self)

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or [] if it is missing."""
        folder = self._child(subfolder)
        if not self._fs.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(folder)
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this folder. Raise OSError on failure or if the target exists."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
