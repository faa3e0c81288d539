"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Marker file that Spark creates in a directory once a write has completed.
SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as required by a table catalog."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_any_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of an arbitrary file in ``directory``, or None if there is none."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return None
    statuses = fs.listStatus(hadoop_path)
    return f"{directory}/{statuses[0].getPath().getName()}" if len(statuses) else None


def read_last_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the last ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - num_bytes, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``path`` of each input file of ``df``, including zero-byte files.

    The result is built in the JVM from Spark's file index, so the list never passes through Python.
    """
    spark = df.sparkSession
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    paths = to_scala_seq(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory, failing if ``new_path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def folder_kept_on_failure(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory under ``parent`` that is deleted only if the block succeeds."""
    temp_dir = f"{parent}/{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    # Delete the marker first so that a partially deleted directory never looks complete.
    fs.delete(hadoop_path.suffix(f"/{SUCCESS_MARKER}"), False)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
