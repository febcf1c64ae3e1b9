"""Publish versioned output atomically.

Each run writes to a new version directory under its output root and creates a commit marker last.
Readers use the latest version with a marker, so partial writes are never visible and a rerun cannot
duplicate or mix with earlier output. Nothing is renamed, overwritten or deleted, so these
guarantees also hold on object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from clickloom.sources import files

PUBLISHED_MARKER = "_PUBLISHED"


def list_published_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Return the published directories under ``root``, keyed by version number, oldest first."""
    version_dirs: dict[int, str] = {}
    for marker_path in files.find(spark, f"{root}/v[0-9]*-*/{PUBLISHED_MARKER}"):
        dir_name = marker_path.split("/")[-2]
        version_dirs.setdefault(int(dir_name[1:].split("-")[0]), f"{root}/{dir_name}")
    return dict(sorted(version_dirs.items()))


def get_latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Return the directory of the latest published version, or ``None`` if there is none."""
    return next(reversed(list_published_versions(spark, root).values()), None)


def resolve(spark: SparkSession, path: str) -> str:
    """Resolve an output root to its latest published version; return other paths unchanged."""
    return get_latest_version_path(spark, path) or path


@contextmanager
def publish_version(
    spark: SparkSession, root: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new version directory path and publish it if the block exits without an error."""
    if number is None:
        number = max(list_published_versions(spark, root), default=0) + 1
    version_dir = f"{root}/v{number:010d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    files.write_bytes(spark, f"{version_dir}/{PUBLISHED_MARKER}")
