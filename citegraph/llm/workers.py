"""Helpers for running Python code over documents on executors, in size-bounded slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

import citegraph
from citegraph.llm.documents import temp_column_name
from citegraph.runtime.checkpoints import get_checkpoint_folder
from citegraph.sources import files

Model = TypeVar("Model")

# Intermediate arrays are many times larger than their input, so limit the input a task processes at once.
SLICE_BYTES = 4 << 20
BYTES_PER_LIST_ELEMENT = 8

_ship_library_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without having it installed."""
    context = spark.sparkContext
    package_dir = Path(citegraph.__file__).parent
    archive_name = f"{package_dir.name}-sources.zip"
    with _ship_library_lock:
        # If the package was imported from an archive, it was already submitted with the job.
        if not package_dir.is_dir() or any(
            added_file.endswith(archive_name) for added_file in context.listFiles
        ):
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{get_checkpoint_folder(spark)}/{archive_name}"
        files.write_bytes(spark, path, content.getvalue())
        context.addPyFile(path)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive rows into slices with a total size of about ``limit``. Rows are never split."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def value_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each string, binary or list value."""
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        return BYTES_PER_LIST_ELEMENT * pc.list_value_length(values).fill_null(
            0
        ).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy()


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data bytes of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, content: np.ndarray) -> pa.Array:
    """Build a binary array from byte offsets into ``content``, without copying it. Inverse of `buffers`."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def add_columns(
    rows: DataFrame,
    source: Column,
    model: Model,
    compute: Callable[[Model, pa.Array], pa.StructArray],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the fields of ``schema`` as columns by applying ``compute`` to each slice of ``source``.

    Only ``source`` is sent to Python. The model is broadcast, so any state that a worker builds or
    caches on it is reused across tasks.
    """
    ship_library(rows.sparkSession)
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(value_sizes(batch), slice_bytes):
                yield compute(broadcast_model.value, batch[row_slice])

    # Mark the UDF non-deterministic so that the optimiser does not re-evaluate it for every filter on its output.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = temp_column_name()
    fields = {name: col(result_col)[name] for name in udf.returnType.names}
    return rows.withColumn(result_col, udf(source)).withColumns(fields).drop(result_col)
