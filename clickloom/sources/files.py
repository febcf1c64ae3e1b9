"""Helpers for small metadata files on any file system Spark is configured to use."""

from __future__ import annotations

import json
import re
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern, without fetching each match from the JVM."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local or network-mounted disk rather than in remote storage."""
    return qualify_path(spark, path).startswith("file:")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or directory into an existing directory, keeping its name."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if not fs.rename(
        hadoop_path,
        get_hadoop_fs_and_path(spark, f"{folder}/{hadoop_path.getName()}")[1],
    ):
        raise OSError(f"cannot move {path} into {folder}")


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a file and any missing parent directories. Fails if the file already exists."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small UTF-8 text file."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_schema(spark: SparkSession, path: str) -> StructType:
    """Read a Spark schema from a JSON file."""
    return StructType.fromJson(json.loads(read_text(spark, path)))


def get_arrow_fs_and_path(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path for accessing a qualified path from a Python task."""
    if qualified_path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", qualified_path))


def partition_folder_name(column: str, value: str) -> str:
    """Return the ``column=value`` partition directory name. Only punctuation is escaped."""
    return f"{column}=" + re.sub(r"\W", lambda match: quote(match[0], safe=""), value)


def decoded_path(path_expr: str) -> str:
    """Return a SQL expression that URL-decodes all or part of ``_metadata.file_path``."""
    return f"url_decode(replace({path_expr}, '+', '%2B'))"
