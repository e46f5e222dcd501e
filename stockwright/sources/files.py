"""File operations missing from PySpark, implemented with the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> "Location":
        """Return this location with a fully qualified URI that other applications can use."""
        return Location(
            self.spark, self._system.makeQualified(self._hadoop_path).toString()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid4().hex}"
        )
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(
                f"{self.path} was written by another run in the meantime"
            )


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/stockwright-{uuid4().hex}")
        self._system.mkdirs(self._hadoop_path)
        self._system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)
        self._system.cancelDeleteOnExit(self._hadoop_path)
