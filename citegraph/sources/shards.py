"""Load Parquet files with inconsistent column types.

Spark cannot read a column that is numeric in one file and a string in another, even with schema
merging. Files are therefore grouped by the schema in their footer. Each group is read in a single scan,
so the plan grows with the number of distinct schemas rather than the number of files.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, struct
from pyspark.sql.types import StructType

from citegraph.errors import MissingTableError, ShardSchemaMismatchError
from citegraph.functions.columns import quote_identifier
from citegraph.functions.text import cast_columns_to_string
from citegraph.operators.joins import union_all, with_group_aggregates
from citegraph.runtime.checkpoints import materialise
from citegraph.runtime.session import run_concurrently
from citegraph.sources import files

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

FOOTERS_PER_TASK = 64

# This footer metadata entry distinguishes Spark types that share a Parquet type, such as intervals and integers.
SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

# Per-file results are checkpointed in batches of this size to keep each query plan small.
FILES_PER_PLAN = 64


@dataclass(frozen=True)
class FileGroup:
    """Files that were written with the same schema."""

    schema: StructType
    paths: Sequence[str]

    def read(self, spark: SparkSession, skip_missing: bool = True) -> DataFrame:
        """Read the files, ignoring any deleted since listing if ``skip_missing`` is set. Other errors fail the job."""
        reader = spark.read.schema(self.schema).options(
            ignoreMissingFiles=skip_missing,
            ignoreCorruptFiles=False,
            recursiveFileLookup=True,
        )
        paths = self.paths
        while True:
            try:
                return reader.parquet(*map(files.escape_glob, paths))
            except AnalysisException:
                existing_paths = [path for path in paths if files.exists(spark, path)]
                if not skip_missing or len(existing_paths) == len(paths):
                    raise
                paths = existing_paths


def load_shards(
    spark: SparkSession,
    location: str | Sequence[str],
    transform: Transform | None = None,
    *,
    path_column: str | None = None,
    per_file: bool = False,
    skip_missing: bool = True,
) -> DataFrame:
    """Read each file with its own schema, transform it, and union the results by column name.

    Args:
        location: a prefix or glob pattern to search, or a list of file paths.
        transform: a DataFrame transformation; by default every column is cast to string.
        path_column: add each row's source file path as this column. A ``transform`` that groups by it
            processes each file independently and still needs only one scan per schema.
        per_file: call ``transform`` once per file rather than once per schema. This plans a scan
            for each file, so reserve it for transforms that cannot use ``path_column``.
        skip_missing: ignore files that no longer exist when they are read.

    Raises:
        MissingTableError: no files were found, or a file is missing and ``skip_missing`` is false.
        ShardSchemaMismatchError: the transformed files have different column names or types.
    """
    transform = transform or cast_columns_to_string
    groups = group_by_schema(spark, location, skip_missing)
    if per_file:
        groups = [
            FileGroup(group.schema, [path]) for group in groups for path in group.paths
        ]
    scans = [group.read(spark, skip_missing) for group in groups]
    if path_column is not None:
        scans = [
            scan.withColumn(path_column, col("_metadata.file_path")) for scan in scans
        ]
    dfs = [transform(scan) for scan in scans]

    expected_dtypes = sorted(dfs[0].dtypes)
    for group, df in zip(groups, dfs):
        if sorted(df.dtypes) != expected_dtypes:
            raise ShardSchemaMismatchError(
                f"{group.paths[0]} gives {sorted(df.dtypes)}, but {groups[0].paths[0]} gives {expected_dtypes}"
            )
    while len(dfs) > FILES_PER_PLAN:
        batches = [
            union_all(dfs[start : start + FILES_PER_PLAN])
            for start in range(0, len(dfs), FILES_PER_PLAN)
        ]
        dfs = [
            table.frame
            for table in run_concurrently(
                spark, [partial(materialise, batch) for batch in batches]
            )
        ]
    return union_all(dfs)


def detect_type_drift(spark: SparkSession, location: str | Sequence[str]) -> DataFrame:
    """Return the ``stored_type``, ``row_count`` and ``null_rows`` of each column in each non-empty file.

    ``drifts`` flags columns whose stored type differs between files.
    """
    profiles = materialise(
        union_all(
            [
                _read_column_profile(spark, group)
                for group in group_by_schema(spark, location)
            ]
        )
    )
    flagged = with_group_aggregates(
        profiles.frame, ["column_name"], drifts="min(stored_type) != max(stored_type)"
    )
    return flagged.select(
        "path", "column_name", "stored_type", "drifts", "row_count", "null_rows"
    )


def group_by_schema(
    spark: SparkSession, location: str | Sequence[str], skip_missing: bool = True
) -> list[FileGroup]:
    """Group the files from a prefix, glob pattern or path list by schema, reading only their footers."""
    paths = (
        files.data_files(spark, location)
        if isinstance(location, str)
        else list(location)
    )
    path_groups = _group_by_footer_digest(spark, paths)
    file_groups = run_concurrently(
        spark,
        [
            partial(_resolve_file_group, spark, group_paths, skip_missing)
            for group_paths in path_groups
        ],
    )

    merged_groups: dict[str, FileGroup] = {}
    for group in filter(None, file_groups):
        merged_groups.setdefault(
            group.schema.json(), FileGroup(group.schema, [])
        ).paths.extend(group.paths)
    if not merged_groups:
        raise MissingTableError(
            f"no Parquet files found at {location if isinstance(location, str) else 'the listed paths'}"
        )
    return list(merged_groups.values())


def _resolve_file_group(
    spark: SparkSession, alike: Sequence[str], skip_missing: bool
) -> FileGroup | None:
    """Build a file group using the Spark schema of the first path in ``alike`` that still exists."""
    for index, path in enumerate(alike):
        if files.exists(spark, path):
            reader = spark.read.options(
                ignoreCorruptFiles=False, recursiveFileLookup=True
            )
            return FileGroup(
                reader.parquet(files.escape_glob(path)).schema, alike[index:]
            )
        if not skip_missing:
            raise MissingTableError(f"{path} no longer exists")
        logger.warning("skipping %s, which no longer exists", path)
    return None


def _group_by_footer_digest(
    spark: SparkSession, paths: Sequence[str]
) -> list[list[str]]:
    """Group files by a digest of their footer's schema, computed on the executors.

    Any file that Arrow cannot open is placed in its own group for Spark to handle.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_schema(path: str) -> str:
            try:
                footer = pq.read_metadata(
                    path.removeprefix("file:").replace("s3a://", "s3://", 1)
                )
            except (OSError, pa.ArrowException):
                return path
            # Skip the first line of the schema string, which only identifies the Python object.
            _, parquet_schema = str(footer.schema).split("\n", 1)
            spark_schema = (footer.metadata or {}).get(SPARK_SCHEMA_KEY, b"")
            return hashlib.sha256(parquet_schema.encode() + spark_schema).hexdigest()

        for batch in batches:
            yield pa.record_batch(
                {
                    "index": batch["index"],
                    "kind": list(map(hash_schema, batch["path"].to_pylist())),
                }
            )

    listing = spark.createDataFrame(
        pa.table({"index": range(len(paths)), "path": paths}),
        "index bigint, path string",
    )
    task_count = max(1, math.ceil(len(paths) / FOOTERS_PER_TASK))
    paths_by_digest: dict[str, list[str]] = {}
    for index, digest in sorted(
        listing.coalesce(task_count)
        .mapInArrow(compute_digests, "index bigint, kind string")
        .collect()
    ):
        paths_by_digest.setdefault(digest, []).append(paths[index])
    return list(paths_by_digest.values())


def _read_column_profile(spark: SparkSession, group: FileGroup) -> DataFrame:
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(
                field.dataType.simpleString().replace("timestamp_ntz", "timestamp")
            ).alias("stored_type"),
            expr(f"count_if({quote_identifier(field.name)} IS NULL) AS null_rows"),
        )
        for field in group.schema
    ]
    per_file = group.read(spark).groupBy(expr("_metadata.file_path AS path"))
    profile = per_file.agg(
        expr("count(1) AS row_count"), array(*column_stats).alias("columns")
    )
    return profile.selectExpr("path", "row_count", "inline(columns)")
