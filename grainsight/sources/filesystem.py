"""Helpers for any Hadoop-compatible file system. None of them deletes or overwrites a file."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import batched

from pyspark.sql import SparkSession

_OPEN_FILES = 16


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_mtime_millis(spark: SparkSession, path: str) -> int:
    """Return the modification time of the file at ``path`` in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def first_bytes(
    spark: SparkSession, paths: Sequence[str], count: int
) -> Iterator[bytes]:
    """Yield the first ``count`` bytes of each file, decompressed according to its extension.

    All paths must be on the same file system.
    """
    hadoop = spark._jvm.org.apache.hadoop
    path_cls = hadoop.fs.Path
    codec_factory = hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    fs, _ = _resolve_hadoop_path(spark, paths[0])

    def read_prefix(path: str) -> bytes:
        hadoop_path = path_cls(path)
        codec = codec_factory.getCodec(hadoop_path)
        raw_stream = fs.open(hadoop_path)
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return stream.readNBytes(count)

    with ThreadPoolExecutor(_OPEN_FILES) as pool:
        for batch in batched(paths, 16 * _OPEN_FILES):
            yield from pool.map(read_prefix, batch)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory within one file system. Raise ``OSError`` if ``destination`` already exists."""
    fs, destination_path = _resolve_hadoop_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], destination_path
    ):
        raise OSError(f"{source} could not be moved to {destination}.")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
