"""Hadoop file system helpers and versioned directories with completion markers.

Data that must stay readable during an overwrite is stored as numbered versions under one path. A writer
writes the next version and then marks it complete; readers use the latest complete version. Nothing is
renamed or deleted, so this is safe on object stores and does not affect readers of older versions.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"version-(\d+)-[0-9a-f]+")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write the completion marker, which tells readers that a directory is fully written."""
    touch(spark, f"{directory}/{_COMPLETION_MARKER}")


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has a completion marker."""
    return exists(spark, f"{directory}/{_COMPLETION_MARKER}")


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """List all version directories under ``path``, complete or not, newest first."""
    return [
        f"{path}/{name}"
        for name in reversed(list_names(spark, path))
        if _VERSION_PATTERN.fullmatch(name)
    ]


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest complete version directory, or None if there is none."""
    return next(
        (
            version_dir
            for version_dir in list_versions(spark, path)
            if is_complete(spark, version_dir)
        ),
        None,
    )


def list_incomplete_versions(spark: SparkSession, path: str) -> list[str]:
    """List the incomplete version directories newer than the current version, newest first."""
    return list(
        takewhile(
            lambda version_dir: not is_complete(spark, version_dir),
            list_versions(spark, path),
        )
    )


def new_version_path(spark: SparkSession, path: str) -> str:
    """Return the path for the next version. A random suffix prevents collisions between concurrent writers."""
    versions = list_versions(spark, path)
    latest_number = int(versions[0].rsplit("-", 2)[1]) if versions else 0
    return f"{path}/version-{latest_number + 1:08d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version path and commit it as the current version if the block exits without an error."""
    version_dir = new_version_path(spark, path)
    yield version_dir
    mark_complete(spark, version_dir)


def resume_or_create_version(spark: SparkSession, path: str, source_id: str) -> str:
    """Return the latest version if it is incomplete and tagged with ``source_id``, or create one with that tag."""
    source_marker = f"_source-{source_id}"
    for latest_dir in list_incomplete_versions(spark, path)[:1]:
        if exists(spark, f"{latest_dir}/{source_marker}"):
            return latest_dir
    version_dir = new_version_path(spark, path)
    touch(spark, f"{version_dir}/{source_marker}")
    return version_dir
