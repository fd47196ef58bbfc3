"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve("")
        return fs.makeQualified(path).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        fs, path = self._resolve(name)
        return fs.exists(path)

    def names_descending(self) -> Iterator[str]:
        """Yield entry names in descending order, or nothing if the directory doesn't exist."""
        fs, pattern = self._resolve("*")
        entries = fs.globStatus(pattern) or []
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        fs, path = self._resolve(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small text file."""
        fs, path = self._resolve(name)
        if fs.getUri().getScheme() == "file":
            fs = fs.getRawFileSystem()
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            # Unlike the local file system, HDFS needs OVERWRITE to rename onto an existing file.
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(temp_path, path, options)

    def _resolve(self, name: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
