"""File operations built on the Hadoop FileSystem API, supporting any storage Spark can read: HDFS, object stores, local."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FolderEntry:
    """Metadata for a file or subfolder in a folder listing."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_ms: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[FolderEntry]:
    """List the contents of a folder, non-recursively."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(folder)
    entries = []
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        name = path.rsplit("/", 1)[1]
        entries.append(
            FolderEntry(
                name,
                path,
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
        )
    return entries


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit, and return a callback that deletes it earlier.

    Raises ``OSError`` if the path already exists.
    """
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make a new folder at {path}")
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def check_overwritable(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> str:
    """Return ``path`` if it is safe to overwrite (missing, empty or previous Spark output), and raise otherwise."""
    if not exists(spark, path) or exists(spark, f"{path}/_SUCCESS"):
        return path
    output_prefixes = ("part-", "_", *([f"{partition_by}="] if partition_by else []))
    if not all(
        entry.name.startswith(output_prefixes) for entry in list_folder(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds files that are no earlier output, so it is not replaced"
        )
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file. The target must not exist."""
    (source_fs, source_path), (target_fs, target_path) = _resolve(
        spark, source
    ), _resolve(spark, target)
    # The local file system cannot build a checksum path for a file name containing a colon, so bypass checksums.
    source_fs = (
        source_fs.getRawFileSystem() if source_fs.getScheme() == "file" else source_fs
    )
    conf = spark._jsc.hadoopConfiguration()
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        source_fs, source_path, target_fs, target_path, False, False, conf
    )


def write_parquet_with_cleanup(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> Callable[[], None]:
    """Write ``df`` as Parquet, overwriting any previous output, and return a callback that deletes the folder."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        check_overwritable(df.sparkSession, folder, partition_by),
        "overwrite",
        partition_by,
    )
    fs, hadoop_path = _resolve(df.sparkSession, folder)
    return lambda: fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
