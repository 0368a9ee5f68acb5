"""Byte-level BPE from a table of merge ranks, backed by sentencepiece.

Rank-based BPE always merges the adjacent pair whose concatenated bytes have the lowest rank, leftmost first.
Sentencepiece always merges the pair whose concatenated piece has the highest score, leftmost first. The
vocabulary is therefore serialised as a sentencepiece model, with one character per byte, the negated rank
as the score and no normalisation. No training is involved, and token ids equal ranks.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from citegraph.functions.columns import require_columns
from citegraph.llm.documents import sanitize_text
from citegraph.llm.word_cache import WordCache
from citegraph.llm.workers import add_columns, binary_array, buffers

# The pre-tokenisation pattern that byte-level rank files assume. Merges never cross a match boundary.
PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Map bytes to the 256 letters starting at U+0100, none of which sentencepiece treats specially.
BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
CHAR_TO_BYTE = codecs.charmap_build(BYTE_TO_CHAR)

# Field numbers and enum values of the sentencepiece model format.
MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
TRAINER_FIELDS = {"model_type": 3}
NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
BPE_MODEL = 2
UNKNOWN_PIECE = 2

# Encoding workers also hold a word cache in memory, so they use smaller slices than other workers.
ENCODING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, stored as a serialised sentencepiece model."""

    model: bytes

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> ByteBpe:
        """Build a tokenizer from a vocabulary that covers all 256 bytes and has contiguous ranks starting at 0."""
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "the ranks must count from 0 without gaps, and cover all 256 single bytes"
            )
        ranked_tokens = enumerate(sorted(ranks, key=ranks.__getitem__))
        pieces = [
            _encode_protobuf_message(
                PIECE_FIELDS, piece=_bytes_to_chars(token), score=-float(rank)
            )
            for rank, token in ranked_tokens
        ]
        # The format requires an unknown piece. It takes the last id and is never emitted.
        pieces.append(
            _encode_protobuf_message(PIECE_FIELDS, piece="<unk>", type=UNKNOWN_PIECE)
        )
        trainer_spec = _encode_protobuf_message(TRAINER_FIELDS, model_type=BPE_MODEL)
        normalizer_spec = _encode_protobuf_message(
            NORMALIZER_FIELDS,
            name="identity",
            add_dummy_prefix=0,
            remove_extra_whitespaces=0,
            escape_whitespaces=0,
        )
        specs = _encode_protobuf_message(
            MODEL_FIELDS, trainer_spec=trainer_spec, normalizer_spec=normalizer_spec
        )
        return cls(
            b"".join(
                _encode_protobuf_message(MODEL_FIELDS, pieces=piece) for piece in pieces
            )
            + specs
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> ByteBpe:
        """Load a tokenizer from a local file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. The input must not contain nulls."""
        return self._words.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. The input must not contain nulls."""
        token_offsets, data = buffers(self._token_bytes.take(ids.flatten()))
        list_offsets = ids.offsets.to_numpy()
        return binary_array(token_offsets[list_offsets - list_offsets[0]], data).cast(
            pa.binary()
        )

    def __reduce__(self) -> tuple:
        return ByteBpe, (self.model,)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return {piece: rank for rank, piece in enumerate(pieces)}

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array(
            [
                codecs.charmap_encode(piece, "strict", CHAR_TO_BYTE)[0]
                for piece in self._piece_ids
            ]
        )

    @cached_property
    def _words(self) -> WordCache:
        tokenise = partial(_encode_pre_tokens, self._processor, self._piece_ids)
        return WordCache(tokenise, pc.binary_length(self._token_bytes).to_numpy())


def encode(docs: DataFrame, tokenizer: ByteBpe, round_trip: bool = False) -> DataFrame:
    """Tokenise ``text`` into ``token_ids``. Null or empty text gives no ids, and special tokens are never emitted.

    With ``round_trip``, the same pass also adds ``decoded`` as `decode` would.
    """
    require_columns(docs, ["text"], "the document table")
    add_token_columns = partial(
        add_columns, docs, sanitize_text(), tokenizer, slice_bytes=ENCODING_SLICE_BYTES
    )
    if round_trip:
        return add_token_columns(
            _round_trip_batch, "token_ids array<int>, decoded binary"
        )
    return add_token_columns(_encode_batch, "token_ids array<int>")


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Nulls produce no bytes; an unknown id fails the job."""
    require_columns(df, ["token_ids"], "the token table")
    ids = coalesce(array_compact("token_ids"), array())
    return add_columns(df, ids, tokenizer, _decode_batch, "decoded binary")


def _encode_batch(tokenizer: ByteBpe, texts: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays([tokenizer.encode(texts)], ["token_ids"])


def _decode_batch(tokenizer: ByteBpe, ids: pa.ListArray) -> pa.StructArray:
    return pa.StructArray.from_arrays([tokenizer.decode(ids)], ["decoded"])


def _round_trip_batch(tokenizer: ByteBpe, texts: pa.Array) -> pa.StructArray:
    ids = tokenizer.encode(texts)
    return pa.StructArray.from_arrays(
        [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
    )


def _encode_pre_tokens(
    processor: SentencePieceProcessor, piece_ids: Mapping[str, int], texts: list[str]
) -> Iterator[Sequence[int]]:
    pre_tokens = [
        _bytes_to_chars(match.encode())
        for text in texts
        for match in PRE_TOKEN_PATTERN.findall(text)
    ]
    # A pre-token in the vocabulary is encoded as a single token, even if no sequence of merges produces it.
    vocab_ranks = list(map(piece_ids.get, pre_tokens))
    to_merge = [
        pre_token for pre_token, rank in zip(pre_tokens, vocab_ranks) if rank is None
    ]
    merged_ids = iter(processor.encode(to_merge, num_threads=1))
    return (next(merged_ids) if rank is None else (rank,) for rank in vocab_ranks)


def _bytes_to_chars(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", BYTE_TO_CHAR)[0]


def _encode_protobuf_message(
    field_numbers: Mapping[str, int], **fields: int | float | str | bytes
) -> bytes:
    """Serialise fields as protobuf, using wire types 0 (varint), 5 (32-bit float) and 2 (length-delimited)."""
    parts = []
    for name, value in fields.items():
        if isinstance(value, int):
            wire_type, payload = 0, _encode_varint(value)
        elif isinstance(value, float):
            wire_type, payload = 5, struct.pack("<f", value)
        else:
            content = value.encode() if isinstance(value, str) else value
            wire_type = 2
            payload = _encode_varint(len(content)) + content
        parts += [_encode_varint(field_numbers[name] << 3 | wire_type), payload]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
