"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory path with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def exists(self, relative_path: str = "") -> bool:
        return self._system.exists(self._at(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        statuses = self._system.listStatus(self._at(relative_path))
        # Fetch the listing in one Py4J call. A call per entry would slow streams as entries grow.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self, relative_path: str = "") -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._system.getContentSummary(self._at(relative_path)).getLength()

    def create(self, relative_path: str = "") -> None:
        self._system.mkdirs(self._at(relative_path))

    def write_text(self, relative_path: str, text: str) -> None:
        stream = self._system.create(self._at(relative_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def remove(self, relative_path: str) -> None:
        self._system.delete(self._at(relative_path), True)
