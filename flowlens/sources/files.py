"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the names left by a completed or interrupted Spark write, including checksum files.
_SPARK_OUTPUT_NAME_PATTERN = re.compile(r"\.?(part-\d+-.+|_SUCCESS(\.crc)?|_temporary)")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, a directory or all matches of a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def safe_overwrite_writer(
    df: DataFrame, folder: str, *partition_by: str
) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the target contains anything but Spark output.

    Spark clears the directory on overwrite, so a wrong path would delete unrelated data.
    """
    _check_safe_to_overwrite(df.sparkSession, folder, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_text(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small metadata file, raising if it already exists."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{folder}/_{name}-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def parquet_columns(
    spark: SparkSession, path: str, may_open: Callable[[str], bool]
) -> list[str] | None:
    """Return the columns of the first file allowed by ``may_open``, or None. Runs no Spark job."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.isFile(hadoop_path):
        reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        schema = (
            reader.readFooter(fs.getConf(), hadoop_path).getFileMetaData().getSchema()
        )
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
    names = filter(may_open, list_names(spark, path))
    child_columns = (
        parquet_columns(spark, f"{path}/{name}", may_open) for name in names
    )
    return next(filter(None, child_columns), None)


def delete_working_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named working directory that the caller has just created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _check_safe_to_overwrite(
    spark: SparkSession, folder: str, partition_by: Sequence[str]
) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.isFile(hadoop_path):
        raise FileExistsError(
            f"{folder} is a file, not the folder of an earlier result"
        )
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if partition_by and name.startswith(f"{partition_by[0]}="):
            _check_safe_to_overwrite(spark, f"{folder}/{name}", partition_by[1:])
        elif not _SPARK_OUTPUT_NAME_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{folder} holds {name}, which is no part of an earlier result"
            )


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
