"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a Hadoop glob pattern, including hidden ones."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    return [
        path.rsplit("/", 1)[1] for path in matching(spark, f"{escape_glob(folder)}/*")
    ]


def data_files(spark: SparkSession, location: str) -> list[str]:
    """Recursively list the data files under a prefix or glob pattern using Spark's parallel listing."""
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(location)
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(unquote(uri) for uri in listing.inputFiles())


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, destination_path = _get_filesystem_and_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise FileExistsError(f"cannot move {source} to {destination}")


def try_create_marker(spark: SparkSession, marker: str) -> bool:
    """Create an empty marker file if it does not exist, and return whether this call created it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, marker)
    return fs.createNewFile(hadoop_path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme, that Spark's writers resolve ``path`` to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a staging path and renaming it."""
    fs, staging_path = _get_filesystem_and_path(
        spark, f"{path}.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(staging_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, staging_path.toString(), path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a small JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
