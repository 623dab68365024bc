"""Small-file helpers built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_files(spark: SparkSession, uris: Sequence[str]) -> str:
    """Hash a table's sorted ``inputFiles`` and the first file's modification time. A rewrite changes at least one."""

    def get_mtime(uri: str) -> int:
        fs, hadoop_path = _get_fs_and_path(spark, spark._jvm.java.net.URI(uri))
        return fs.getFileStatus(hadoop_path).getModificationTime()

    sorted_uris = sorted(uris)
    return hashlib.sha256(
        json.dumps([sorted_uris, *map(get_mtime, sorted_uris[:1])]).encode()
    ).hexdigest()[:16]


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document atomically, so readers never see a partial write."""
    parent_dir, file_name = path.rsplit("/", 1)
    fs, temp_path = _get_fs_and_path(spark, f"{parent_dir}/.{file_name}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(document, indent=2, default=str).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(temp_path, hadoop.Path(path), options)


def read_document(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``write_document``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
