"""Small-file I/O on any Spark-supported file system, using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class FileStore:
    """Lists, reads and creates small files under one root. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        entries = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(path)
        )
        # Concatenate in the JVM, because fetching each entry over Py4J takes milliseconds.
        listing = self._jvm.scala.Predef.genericWrapArray(entries).mkString("\n")
        return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())

    def read_text(self, path: str) -> str:
        """Read the full contents of a UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file. Fails if the path exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
