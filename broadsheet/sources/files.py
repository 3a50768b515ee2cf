"""Helpers for small metadata files on the cluster's file system, using Spark's Hadoop client."""

import json
import re
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name(prefix: str) -> str:
    """Generate a file name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, raising ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/{generate_unique_name('.draft')}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file atomically using ``write_bytes``."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``write_json``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def last_json_name(spark: SparkSession, directory: str) -> str | None:
    """Return the lexicographically last JSON file name in a directory, or None if there is none."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{directory}/*.json")
    matches = file_system.globStatus(pattern)
    return matches[-1].getPath().getName() if matches else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def root_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of a path's base directory.

    The base is the directory itself, a file's parent, or the last directory before any wildcard.
    """
    wildcard = re.search(r"[*?\[{]", path)
    if wildcard or is_file(spark, path):
        path = (
            path[: path.rfind("/", 0, wildcard.start() if wildcard else len(path)) + 1]
            or "."
        )
    file_system, root = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(root).depth()
