"""Compression-based language identification.

Sample text for each language is used as a raw-content zstandard dictionary. A document is compressed once
per dictionary and assigned the language that gives the smallest compressed size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from citegraph.functions.columns import aliased_exprs, require_columns
from citegraph.llm.documents import sanitize_text
from citegraph.llm.workers import add_columns
from citegraph.runtime.checkpoints import materialise

UNDETERMINED = "und"

# Digits, punctuation and whitespace carry little language signal, so they are mapped to spaces.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

# Compress long texts in blocks; otherwise back-references within the text would outweigh the dictionary.
BLOCK_BYTES = 4_096
COMPRESSION_LEVEL = 6

# The dictionaries are sent to every executor, so training fails if their total size exceeds this limit.
MAX_MODEL_BYTES = 256 << 20

PREDICTION_SCHEMA = "best_lang string, lang_score double, lang_margin double"
PREDICTION_ARROW_TYPE = pa.struct(
    {"best_lang": pa.string(), "lang_score": pa.float64(), "lang_margin": pa.float64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    def predict(self, text: str) -> tuple[str, float, float]:
        """Return the best-compressing language, its score and its margin (size reduction relative to the runner-up).

        Each byte saved doubles a language's weight in the score. Ties are broken by language name. For a
        single-language model, the runner-up is compression without a dictionary.
        """
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        normalised = _normalize_text(text)
        blocks = [
            normalised[start : start + BLOCK_BYTES]
            for start in range(0, len(normalised), BLOCK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._compressors
        ]
        best_size, language = min(zip(sizes, sorted(self.dictionaries)))
        sizes.remove(best_size)
        score = 1 / (1 + sum(2.0 ** min(best_size - size, 0) for size in sizes))
        return language, score, max(1 - best_size / min(sizes), 0.0)

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.dictionaries,)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        compressors = []
        for language in sorted(self.dictionaries):
            dictionary = zstandard.ZstdCompressionDict(
                self.dictionaries[language], zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(level=COMPRESSION_LEVEL)
            compressors.append(zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary))
        if len(compressors) == 1:
            compressors.append(zstandard.ZstdCompressor(COMPRESSION_LEVEL))
        return compressors


def train_languages(
    examples: DataFrame, excerpts_per_language: int = 256, excerpt_chars: int = 768
) -> LanguageModel:
    """Build dictionaries from ``text`` and ``lang``, using at most ``excerpts_per_language`` excerpts each.

    Texts are sampled by hash, which also determines each excerpt's offset. Duplicates therefore count once,
    and the result is independent of row order and partitioning. Rows with a null language or no letters
    are ignored.
    """
    require_columns(examples, ["text", "lang"], "the table of examples")
    labelled_df = examples.where("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    hashed_df = labelled_df.where(col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("text")
    )
    start_expr = (
        f"1 + pmod(hash(draw), greatest(length(text) - {excerpt_chars} + 1, 1))"
    )
    sample_cols = aliased_exprs(
        slot=f"pmod(draw, {excerpts_per_language})",
        excerpt=f"substring(text, {start_expr}, {excerpt_chars})",
    )
    buckets = hashed_df.select("lang", "draw", *sample_cols).groupBy("lang", "slot")
    samples = materialise(buckets.agg(*aliased_exprs(excerpt="min_by(excerpt, draw)")))
    if samples.size_in_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"the dictionaries would take {samples.size_in_bytes} bytes; use fewer languages or excerpts"
        )

    excerpts_by_language: dict[str, list[bytes]] = {}
    for language, _, excerpt in sorted(samples.frame.collect()):
        excerpts_by_language.setdefault(language, []).append(_normalize_text(excerpt))
    return LanguageModel(
        {
            language: b" ".join(excerpts)
            for language, excerpts in excerpts_by_language.items()
        }
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add ``best_lang``, ``lang_score`` and ``lang_margin`` from `LanguageModel.predict`, plus ``language``.

    ``language`` is ``best_lang``, or ``und`` if the margin is below ``min_margin``, which indicates text that is
    too short, multilingual or in an unsupported language. Text with no letters, or an empty model,
    gives ``und`` in both columns and a score of 0. Only ``text`` is read.
    """
    require_columns(docs, ["text"], "the document table")
    predictions = add_columns(
        docs, sanitize_text(), model, _predict_batch, PREDICTION_SCHEMA
    )
    is_confident = col("lang_margin") >= min_margin
    return predictions.withColumn(
        "language", when(is_confident, col("best_lang")).otherwise(UNDETERMINED)
    )


def _normalize_text(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(LETTERS_ONLY).split())


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    return pa.array(map(model.predict, texts.to_pylist()), PREDICTION_ARROW_TYPE)
