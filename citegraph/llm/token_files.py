"""Read and write a tokenised corpus as compact binary files, sorted by document id.

Token ids are replaced by their corpus frequency rank, so the 256 most frequent take one byte, and are
encoded with `varbyte`. An output folder contains:

``*.tokens``
    Little-endian: `MAGIC`; the document count and control byte count (64 bits each); one `DOCUMENT_DTYPE`
    record per document; all control bytes; all data bytes. Each document is padded with rank 0 to a multiple
    of four tokens, so that it starts on a control byte boundary.
``index``
    A Parquet table listing the files in order. Unlisted files are orphans from failed tasks.
``corpus.json``
    Written last: the token ids by rank, the end-of-document id, and the starting token offset of each shard.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from citegraph.errors import MissingTableError
from citegraph.functions.columns import require_columns
from citegraph.llm import varbyte
from citegraph.llm.documents import sanitize_text
from citegraph.llm.json_tokenizer import JsonTokenizer
from citegraph.llm.workers import (
    add_columns,
    binary_array,
    buffers,
    ship_library,
    slice_by_size,
    value_sizes,
)
from citegraph.runtime.checkpoints import new_scratch_folder
from citegraph.sources import files

MAGIC = b"TOKRANK1"
HEADER = struct.Struct("<8sQQ")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

TOKENS_PER_FILE = 1 << 24


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: JsonTokenizer,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the token ids to a new folder, sorted by ``doc_id``.

    Null or empty text produces only ``end_id``. Null document ids sort first, and rows with duplicate ids are all
    written, ordered by a hash of their tokens. Empty input produces a valid folder with no token files.
    """
    require_columns(docs, ["doc_id", "text"], "the document table")
    spark = docs.sparkSession
    if end_id < 0:
        raise ValueError("the end id must not be negative")
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")

    # Frequency ranks depend on the whole corpus, so stage the raw token ids in a compressed table first.
    vocabulary = max(tokenizer.largest_id, end_id) + 1
    id_type = np.min_scalar_type(vocabulary - 1)
    staging_path = new_scratch_folder(spark, "token-ids")
    texts = docs.select(col("doc_id").cast("long"), "text")
    tokenised_df = add_columns(
        texts,
        sanitize_text(),
        tokenizer,
        partial(_packed_ids, end_id, id_type),
        "ids binary",
    )
    tokenised_df.drop("text").write.option("parquet.enable.dictionary", False).parquet(
        staging_path, compression="zstd"
    )
    staged_df = spark.read.schema("doc_id bigint, ids binary").parquet(staging_path)

    partial_counts_df = staged_df.select("ids").mapInArrow(
        partial(_count_ids, id_type, vocabulary), "id bigint, uses bigint"
    )
    counts_table = (
        partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    token_counts = np.zeros(vocabulary, np.int64)
    token_counts[counts_table["id"].to_numpy()] = counts_table["uses"].to_numpy()
    ids_by_rank = np.argsort(-token_counts, kind="stable")

    encode_partition = partial(
        _encode_ranks, id_type, np.argsort(ids_by_rank).astype(np.uint32)
    )
    encoded_df = staged_df.mapInArrow(
        encode_partition, "doc_id bigint, n_tokens bigint, control binary, data binary"
    )
    n_shards = max(
        -(-int(token_counts.sum()) // tokens_per_file),
        spark.sparkContext.defaultParallelism,
    )
    # Use the input partition id as the last range key so that even exact duplicates spread across shards.
    keyed_df = encoded_df.withColumns(
        {"tie": xxhash64("control", "data"), "origin": spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        n_shards, "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    write_partition = partial(
        _write_shard, files.absolute_uri(spark, folder), tokens_per_file
    )
    sorted_df.mapInArrow(
        write_partition, "shard int, offset bigint, n_tokens bigint, name string"
    ).write.parquet(f"{folder}/index")

    tokens_by_shard = dict(
        _read_index(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    starts = list(
        accumulate(
            (
                tokens_by_shard.get(shard, 0)
                for shard in range(max(tokens_by_shard, default=0))
            ),
            initial=0,
        )
    )
    metadata = {
        "end_id": end_id,
        "shard_starts": starts,
        "ids_by_rank": ids_by_rank.tolist(),
    }
    files.write_json(spark, f"{folder}/corpus.json", metadata)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus) and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    if not files.exists(spark, f"{folder}/corpus.json"):
        raise MissingTableError(f"{folder} holds no finished token files")
    ship_library(spark)
    metadata = files.read_json(spark, f"{folder}/corpus.json")
    ids_by_rank = np.array(metadata["ids_by_rank"], "<u4")
    starts = np.array(metadata["shard_starts"])
    read_partition = partial(
        _read_files, files.absolute_uri(spark, folder), ids_by_rank, starts, packed
    )
    schema = (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )
    return (
        _read_index(spark, folder)
        .repartitionById(len(starts), "shard")
        .mapInArrow(read_partition, schema)
    )


def decode_file(
    content: bytes, ids_by_rank: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode a token file in batches, yielding `DOCUMENT_DTYPE` records and their concatenated token ids."""
    magic, n_documents, n_control = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    documents = np.frombuffer(content, DOCUMENT_DTYPE, n_documents, HEADER.size)
    control, data = np.split(
        np.frombuffer(content, np.uint8, offset=HEADER.size + documents.nbytes),
        [n_control],
    )
    lengths = documents["n_tokens"].astype(np.int64)
    for doc_slice in slice_by_size(4 * lengths):
        is_token = _build_token_mask(lengths[doc_slice])
        batch_control, control = np.split(control, [len(is_token) // varbyte.GROUP])
        batch_data, data = np.split(
            data, [varbyte.DATA_BYTES.take(batch_control).sum()]
        )
        yield documents[doc_slice], ids_by_rank.take(
            varbyte.decode(batch_control, batch_data)[is_token]
        )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(f"{folder}/index"))


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _build_token_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of non-padding positions for documents padded to a multiple of the varbyte group size."""
    run_lengths = np.column_stack([lengths, -lengths % varbyte.GROUP])
    return np.tile([True, False], len(lengths)).repeat(run_lengths.ravel())


def _packed_ids(
    end_id: int, id_type: np.dtype, tokenizer: JsonTokenizer, texts: pa.Array
) -> pa.StructArray:
    token_lists = tokenizer.encode(texts)
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    terminated_ids = np.insert(
        token_lists.values.to_numpy().astype(id_type), offsets[1:], end_id
    )
    packed = binary_array(
        (offsets + np.arange(len(offsets))) * id_type.itemsize, terminated_ids
    )
    return pa.StructArray.from_arrays([packed.cast(pa.binary())], ["ids"])


def _count_ids(
    id_type: np.dtype, vocabulary: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_counts = np.zeros(vocabulary, np.int64)
    for batch in batches:
        for doc_slice in slice_by_size(value_sizes(batch["ids"])):
            token_counts += np.bincount(
                buffers(batch["ids"][doc_slice])[1].view(id_type), minlength=vocabulary
            )
    yield pa.record_batch(
        {"id": np.flatnonzero(token_counts), "uses": token_counts[token_counts > 0]}
    )


def _encode_ranks(
    id_type: np.dtype, ranks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_slice in slice_by_size(value_sizes(batch["ids"])):
            offsets, content = buffers(batch["ids"][doc_slice])
            lengths = np.diff(offsets) // id_type.itemsize
            is_token = _build_token_mask(lengths)
            padded_ranks = np.zeros(len(is_token), np.uint32)
            padded_ranks[is_token] = ranks.take(content.view(id_type))
            control, data = varbyte.encode(padded_ranks)
            control_offsets = _lengths_to_offsets(-(-lengths // varbyte.GROUP))
            data_offsets = _lengths_to_offsets(
                np.add.reduceat(varbyte.DATA_BYTES.take(control), control_offsets[:-1])
            )
            streams = (
                binary_array(control_offsets, control),
                binary_array(data_offsets, data),
            )
            columns = [
                batch["doc_id"][doc_slice],
                lengths,
                *(stream.cast(pa.binary()) for stream in streams),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "control", "data"])


def _write_shard(
    folder: str, tokens_per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to token files and yield their index entries. File names are unique per task attempt."""
    shard, offset = TaskContext.get().partitionId(), 0
    fs, root = _resolve_file_system(folder)
    fs.create_dir(root)
    for file_index, table in enumerate(_rebatch_by_file(batches, tokens_per_file)):
        documents = np.empty(len(table), DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            table["doc_id"].fill_null(0),
            table["doc_id"].is_valid(),
        )
        documents["n_tokens"] = table["n_tokens"]
        control, data = (
            [buffers(chunk)[1] for chunk in table[stream].chunks]
            for stream in ("control", "data")
        )
        header = HEADER.pack(MAGIC, len(table), sum(map(len, control)))
        file_name = f"{shard:07d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.tokens"
        with fs.open_output_stream(f"{root}/{file_name}") as output:
            for section in (header, documents.tobytes(), *control, *data):
                output.write(section)
        n_tokens = int(documents["n_tokens"].sum())
        yield pa.record_batch(
            {
                "shard": np.int32([shard]),
                "offset": [offset],
                "n_tokens": [n_tokens],
                "name": [file_name],
            }
        )
        offset += n_tokens


def _rebatch_by_file(
    batches: Iterator[pa.RecordBatch], tokens_per_file: int
) -> Iterator[pa.Table]:
    """Yield one table per output file, splitting after the document that reaches ``tokens_per_file``."""
    buffered_batches = []
    remaining_tokens = tokens_per_file
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            n_rows = min(
                int(cumulative_tokens.searchsorted(remaining_tokens)) + 1, len(batch)
            )
            buffered_batches.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffered_batches)
                buffered_batches = []
                remaining_tokens = tokens_per_file
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _read_files(
    folder: str,
    ids_by_rank: np.ndarray,
    starts: np.ndarray,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{root}/{entry['name']}") as source:
            content = source.read()
        start = starts[entry["shard"]] + entry["offset"]
        for documents, ids in decode_file(content, ids_by_rank):
            offsets = _lengths_to_offsets(documents["n_tokens"])
            if packed:
                token_ids = binary_array(4 * offsets, ids).cast(pa.binary())
            else:
                token_ids = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
            doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "token_ids": token_ids,
                }
            )
            start += len(ids)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
