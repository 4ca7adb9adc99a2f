"""Small-file utilities that use the Hadoop FileSystem API to support any location Spark can read."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``_metadata`` row per data file at ``path`` without opening the files."""
    return spark.read.format("binaryFile").load(path).select("_metadata")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a data file at ``path`` is added, removed or rewritten."""
    digest_expr = "hex(bit_xor(xxhash64(_metadata.file_name, _metadata.file_size, _metadata.file_modification_time)))"
    return (
        f"{path}#{list_file_metadata(spark, path).selectExpr(digest_expr).first()[0]}"
    )


def oldest_file_time(spark: SparkSession, path: str) -> tuple[int | None, str]:
    """Return the oldest data file's mtime in epoch milliseconds (None if no files) and the fully qualified ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile():
        return status.getModificationTime(), status.getPath().toString()
    min_mtime_df = list_file_metadata(spark, path).selectExpr(
        "unix_millis(min(_metadata.file_modification_time))"
    )
    return min_mtime_df.first()[0], status.getPath().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. Raise if the file already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


class ManagedFolder:
    """A new, uniquely named directory. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._path = f"{parent}/platepick-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory path. The directory is created on first write."""
        return self._path

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, hadoop_path = _resolve_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)
