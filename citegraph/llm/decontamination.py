"""Detect documents that contain full or partial, exact or fuzzy matches of benchmark items.

Matching ignores case, punctuation and spacing. Each item is split into passages with 50% overlap, and each
passage is searched for within its edit distance budget. A full item that occurs within the error rate always
has a matching passage, as does any verbatim excerpt at least 1.5 times the length of the item's passages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode, size
from pyspark.sql.types import StructType

from citegraph.functions.columns import aliased_exprs, require_columns
from citegraph.llm.documents import row_key, sanitize_text, drop_rejected_rows
from citegraph.llm.qgrams import GAP, Occurrence, QGramIndex
from citegraph.llm.workers import add_columns, slice_by_size, value_sizes
from citegraph.operators.joins import lookup_join, union_all
from citegraph.operators.ordering import assign_batches
from citegraph.runtime.checkpoints import materialise

SPACE = ord(" ")

# Unicode has no cased letters or punctuation at or above this code point.
FOLDED_CODE_POINTS = 0x20000

MATCH_SCHEMA = "position bigint, edits bigint, start bigint, end bigint"


@dataclass(frozen=True)
class MatchSettings:
    """Settings for fuzzy passage matching.

    A passage has about ``passage_chars`` characters, of which a fraction ``error_rate`` may be edited. Items
    shorter than ``min_item_chars`` are skipped because they would match by chance. Executors hold
    ``passages_per_block`` passages at a time; a larger benchmark costs one document scan per block.
    """

    q: int = 8
    error_rate: float = 0.1
    passage_chars: int = 80
    min_item_chars: int = 24
    passages_per_block: int = 25_000

    def __post_init__(self) -> None:
        if not 1 <= self.q <= min(self.min_item_chars, self.passage_chars // 2):
            raise ValueError(
                "q must be at least 1, and at most min_item_chars and half of passage_chars"
            )
        if not 0 <= self.error_rate < 1 / self.q:
            raise ValueError(
                "error_rate must be below 1 / q, or edits could destroy every q-gram"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that share a passage.

    Columns: ``doc_id``, ``item_id``, ``coverage`` (the fraction of the item's passages that matched), ``edits``
    (their minimum edit distance), and the ``start`` and ``end`` of the span that contains them. Ties between
    matches of a passage go to the earliest. Duplicate documents or items produce one row; null or empty
    text on either side produces none.
    """
    agg_exprs = aliased_exprs(
        coverage="count(DISTINCT part) / max(parts)",
        edits="min(edits)",
        start="min(start)",
        end="max(end)",
    )
    item_matches = (
        _find_occurrences(docs, benchmark, matching)
        .groupBy("row_key", "item_id")
        .agg(*agg_exprs)
    )
    return item_matches.select("row_key.doc_id", *item_matches.columns[1:])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    return drop_rejected_rows(
        docs,
        row_key(),
        _find_occurrences(docs, benchmark, matching).select("row_key").distinct(),
    )


def normalise(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with non-word runs collapsed to one space, and a mask of the retained positions."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    folded = _build_folding_table().take(code_points)
    keep_mask = folded != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return folded[keep_mask], keep_mask


@cache
def _build_folding_table() -> np.ndarray:
    def fold_char(char: str) -> int:
        return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE

    table = np.arange(0x110000, dtype=np.uint32)
    table[:FOLDED_CODE_POINTS] = [
        fold_char(chr(code_point)) for code_point in range(FOLDED_CODE_POINTS)
    ]
    return table


@dataclass
class _PassageBlock:
    """A block of consecutive passages, starting at global position ``first_position``."""

    first_position: int
    passages: list[str]
    matching: MatchSettings

    @cached_property
    def index(self) -> QGramIndex:
        symbols = [
            np.frombuffer(passage.encode("utf-32-le"), np.uint32)
            for passage in self.passages
        ]
        return QGramIndex(symbols, self.matching.q, self.matching.error_rate)

    def search(self, texts: list[str]) -> Iterator[tuple[int, ...]]:
        """Yield the text index and the `MATCH_SCHEMA` fields for the best match of each passage in each text."""
        # Concatenate the texts for a single search. Separators exceed every edit budget, so no match crosses one.
        separator = np.full(self.index.budgets.max() + 1, GAP, np.uint32)
        normalised_texts, masks = zip(*map(normalise, texts))
        starts = np.cumsum(
            [0, *(len(symbols) + len(separator) for symbols in normalised_texts)]
        )
        best_matches: dict[int, dict[int, Occurrence]] = {}
        for match in self.index.search(
            np.concatenate(
                [part for symbols in normalised_texts for part in (symbols, separator)]
            )
        ):
            text_matches = best_matches.setdefault(
                int(starts.searchsorted((match.start + match.end) // 2, "right")) - 1,
                {},
            )
            text_matches[match.passage] = min(
                match, text_matches.get(match.passage, match)
            )
        for text_idx, text_matches in best_matches.items():
            offsets = np.flatnonzero(masks[text_idx])
            for match in text_matches.values():
                first, last = offsets.take(
                    [match.start - starts[text_idx], match.end - 1 - starts[text_idx]],
                    mode="clip",
                )
                yield text_idx, self.first_position + match.passage, match.edits, first, last + 1


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings
) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "the document table")
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    split_df = add_columns(
        benchmark.select("item_id", "text"),
        sanitize_text(),
        matching,
        _split_into_passages,
        "passages array<string>",
    )
    exploded_df = split_df.select(
        "item_id",
        size("passages").alias("parts"),
        posexplode("passages").alias("part", "passage"),
    )
    passages, block_sizes = assign_batches(
        exploded_df, ["item_id", "part"], matching.passages_per_block
    )

    texts_df = docs.select(row_key(), sanitize_text().alias("text"))
    schema = StructType([texts_df.schema["row_key"], *StructType.fromDDL(MATCH_SCHEMA)])
    block_matches = []
    for block_idx in range(len(block_sizes)):
        rows = sorted(
            passages.frame.where(f"batch = {block_idx}")
            .select("slot", "passage")
            .collect()
        )
        block = _PassageBlock(
            block_idx * matching.passages_per_block,
            [row.passage for row in rows],
            matching,
        )
        search = partial(
            _search_batches, block=docs.sparkSession.sparkContext.broadcast(block)
        )
        block_matches.append(texts_df.where(lit(bool(rows))).mapInArrow(search, schema))
    matches_df = materialise(union_all(block_matches)).frame
    return lookup_join(
        matches_df, passages.select("position", "item_id", "part", "parts"), "position"
    )


def _split_into_passages(matching: MatchSettings, items: pa.Array) -> pa.StructArray:
    def split_item(item: str) -> list[str]:
        normalised = normalise(item)[0].tobytes().decode("utf-32-le").strip(" ")
        if len(normalised) < matching.min_item_chars:
            return []
        num_halves = 2 * max(1, round(len(normalised) / matching.passage_chars))
        boundaries = [len(normalised) * i // num_halves for i in range(num_halves + 1)]
        return [normalised[start:end] for start, end in zip(boundaries, boundaries[2:])]

    return pa.StructArray.from_arrays(
        [pa.array(map(split_item, items.to_pylist()), pa.list_(pa.string()))],
        ["passages"],
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], block: Broadcast[_PassageBlock]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(value_sizes(batch["text"])):
            if matches := list(
                block.value.search(batch["text"][row_slice].to_pylist())
            ):
                text_indices, *columns = np.array(matches, np.int64).T
                keys = batch["row_key"][row_slice].take(text_indices)
                yield pa.record_batch(
                    [keys, *columns], ["row_key", "position", "edits", "start", "end"]
                )
