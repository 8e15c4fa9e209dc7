"""Read and write small metadata files on any file system configured in Spark."""

import copy
import uuid

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._hadoop_path(path)
        self.file_system = self.path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = self._hadoop_path(self.path, name)
        return child

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._hadoop_path(self.path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.file_system.exists(self.path):
            return []
        names = (
            path.rpartition("/")[2]
            for path in self._paths(self.file_system.listStatus(self.path))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def hidden_paths(self) -> list[str]:
        """Return the hidden paths that Spark skips when reading this directory or glob pattern."""
        patterns = (self.path, self._hadoop_path(self.path, "*"))
        paths = (
            path
            for pattern in patterns
            for path in self._paths(self.file_system.globStatus(pattern))
        )
        return sorted(
            path
            for path in paths
            if path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)
        )

    def read(self, name: str) -> str:
        stream = self.file_system.open(self._hadoop_path(self.path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes = "") -> None:
        """Create a new file atomically by writing a hidden temporary file and renaming it."""
        temp_path, target_path = (
            self._hadoop_path(self.path, file_name)
            for file_name in (f"_{uuid.uuid4().hex}", name)
        )
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.file_system.exists(target_path) or not self.file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"Could not create {target_path.toString()}; is another writer at work?"
            )

    def _paths(self, statuses: object) -> list[str]:
        if statuses is None:
            return []
        # Fetch all paths as one string because each JVM call is slow.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path for path in joined_paths.split("\0") if path]
