"""Helpers for reading, writing and atomically replacing Parquet tables."""

from __future__ import annotations

import datetime
import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citegraph.errors import MissingTableError, UnsafeOverwriteError
from citegraph.functions.columns import require_columns
from citegraph.operators.prepare import Prepared
from citegraph.runtime.session import run_concurrently
from citegraph.sources import files

# Entries that Spark writes to a table directory: part files, markers and checksums.
TABLE_FILE_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    "_spark_metadata",
    ".part-",
    "._SUCCESS",
)

PENDING_REPLACEMENT_MARKER = "_unfinished"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Replace a single table. See `replace_tables`."""
    return replace_tables({path: table})[0]


def replace_tables(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Atomically replace the tables at the given paths and return DataFrames backed by the new files.

    The new tables are fully staged first, so they may be derived from the old ones. A small manifest next to
    the first path then commits them all. A failure before the commit changes nothing; after it,
    `recover_pending_replacements` completes any remaining renames. The old tables are backed up under
    ``_replaced`` and must be removed manually.
    """
    spark = next(iter(tables.values())).sparkSession
    paths = [path.rstrip("/") for path in tables]
    base_dir = posixpath.dirname(paths[0])
    recover_pending_replacements(spark, base_dir)
    commit_id = (
        f"{datetime.datetime.now(datetime.UTC):%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    moves = []
    for path in paths:
        _validate_overwrite_target(spark, path)
        parent, name = posixpath.split(path)
        staging_path, backup_path = (
            posixpath.join(parent, subdir, commit_id, name)
            for subdir in ("_drafts", "_replaced")
        )
        moves.append((staging_path, path, backup_path))

    run_concurrently(
        spark,
        [
            partial(table.write.parquet, staging_path)
            for table, (staging_path, *_) in zip(tables.values(), moves)
        ],
    )
    files.write_json(
        spark,
        posixpath.join(base_dir, PENDING_REPLACEMENT_MARKER, f"{commit_id}.json"),
        moves,
    )
    recover_pending_replacements(spark, base_dir)
    return [_read_written_table(table, path) for path, table in tables.items()]


def recover_pending_replacements(spark: SparkSession, base_dir: str) -> None:
    """Complete any committed but interrupted `replace_tables` call in ``base_dir``. Call this before reading."""
    pending_dir = posixpath.join(base_dir, PENDING_REPLACEMENT_MARKER)
    for name in (
        name for name in files.list_folder(spark, pending_dir) if name.endswith(".json")
    ):
        for staging_path, path, backup_path in files.read_json(
            spark, f"{pending_dir}/{name}"
        ):
            if files.exists(spark, staging_path):
                if files.exists(spark, path):
                    files.move(spark, path, backup_path)
                files.move(spark, staging_path, path)
        files.move(
            spark, f"{pending_dir}/{name}", posixpath.join(base_dir, "_replaced", name)
        )


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    if files.exists(spark, path):
        entries = files.list_folder(spark, path) or files.data_files(
            spark, files.escape_glob(path)
        )
        if unexpected_entries := [
            entry for entry in entries if not entry.startswith(TABLE_FILE_PREFIXES)
        ]:
            raise UnsafeOverwriteError(
                f"{path} is not a table to replace: it holds {unexpected_entries[0]}"
            )


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame backed by the written files."""
    table.write.parquet(path)
    return _read_written_table(table, path)


def _read_written_table(table: DataFrame, path: str) -> DataFrame:
    return table.sparkSession.read.schema(table.schema).parquet(files.escape_glob(path))


@dataclass(frozen=True)
class PreparedPaths:
    """Paths where the prepared edges and publications tables are persisted between runs."""

    edges: str
    publications: str

    @classmethod
    def under(cls, base_dir: str) -> PreparedPaths:
        """Return the paths for both tables under ``base_dir``."""
        return cls(f"{base_dir}/edges", f"{base_dir}/publications")

    def save(self, prepared: Prepared) -> Prepared:
        """Atomically replace both tables and return them backed by the new files."""
        saved_dfs = replace_tables(
            {self.edges: prepared.edges, self.publications: prepared.publications}
        )
        return Prepared(*saved_dfs, prepared.index)

    def load(self, spark: SparkSession) -> Prepared:
        """Read both tables as of the last committed save, or raise `MissingTableError`."""
        recover_pending_replacements(spark, posixpath.dirname(self.edges.rstrip("/")))
        return Prepared(
            _load_table(spark, self.edges, ["source", "target"]),
            _load_table(
                spark, self.publications, ["id", "publication_date", "_min_date"]
            ),
        )


def _load_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    if not files.exists(spark, path):
        raise MissingTableError(f"no prepared table at {path}")
    table = spark.read.parquet(files.escape_glob(path))
    require_columns(table, columns, path)
    return table.select(*columns)
