"""Small-file operations using the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI (scheme and authority), so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the names matching a glob pattern in descending order, fetching them lazily from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return (
        status.getPath().getName() for status in reversed(fs.globStatus(hadoop_path))
    )


def stamp(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the total size and modification time, used as a fingerprint to detect replaced inputs."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return {
        "bytes": fs.getContentSummary(hadoop_path).getLength(),
        "modified": fs.getFileStatus(hadoop_path).getModificationTime(),
    }


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file; return False if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a new UTF-8 file; an existing one is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
