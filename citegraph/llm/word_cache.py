"""A word-level cache that avoids tokenising repeated words.

Byte-level BPE never merges a visible character with following whitespace, or a letter with following
punctuation. A text can therefore be split into words at those boundaries, and its token ids are the
concatenation of its words' ids. Most words in a corpus are cache hits, so few reach the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, islice
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citegraph.llm.workers import binary_array, buffers

# About 150 bytes per entry. A full cache evicts its newer half, since frequent words tend to appear early.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 48

# Cache misses are concatenated into runs and batched to amortise the tokenizer's per-call overhead.
WORDS_PER_RUN = 64
RUNS_PER_CALL = 256

# WIDE_SPACE is the second-to-last UTF-8 byte of any non-ASCII whitespace character.
OTHER, SPACE, WIDE_SPACE, LETTER, STOP = range(5)
BYTE_CLASS_MEMBERS = {
    SPACE: b" \t\n\v\f\r",
    WIDE_SPACE: b"\x80\x81\x9a\xc2",
    LETTER: ascii_letters.encode(),
    STOP: b".,;:!?",
}
BYTE_CLASSES = bytes(
    next(
        (
            byte_class
            for byte_class in BYTE_CLASS_MEMBERS
            if byte in BYTE_CLASS_MEMBERS[byte_class]
        ),
        OTHER,
    )
    for byte in range(256)
)


class WordCache:
    """A caching wrapper around ``tokenise``. ``token_sizes`` maps each token id to its length in bytes."""

    def __init__(
        self,
        tokenise: Callable[[list[str]], Iterable[Sequence[int]]],
        token_sizes: np.ndarray,
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._tokenise = tokenise
        self._token_sizes = token_sizes
        self._capacity = capacity
        self._packed_ids: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        offsets, content = buffers(texts)
        is_boundary = find_word_boundaries(content)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(boundaries, content).dictionary_encode()
        id_offsets, ids = buffers(self._look_up(words.dictionary).take(words.indices))
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(boundaries, offsets)] // 4, ids.view(np.int32)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as packed 32-bit integers, tokenising any cache misses."""
        if len(self._packed_ids) > self._capacity:
            self._packed_ids = dict(
                islice(self._packed_ids.items(), self._capacity // 2)
            )
        cached_ids = pa.array(
            list(map(self._packed_ids.get, _to_pylist(words))), pa.large_binary()
        )
        misses = words.filter(cached_ids.is_null())
        new_ids = self._tokenise_words(misses)
        is_cacheable = pc.less_equal(pc.binary_length(misses), MAX_CACHED_WORD_LENGTH)
        self._packed_ids.update(
            zip(
                _to_pylist(misses.filter(is_cacheable)),
                _to_pylist(new_ids.filter(is_cacheable)),
            )
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _tokenise_words(self, words: pa.Array) -> pa.Array:
        offsets, content = buffers(words)
        is_run_start = ~find_word_boundaries(content)[offsets]
        is_run_start[::WORDS_PER_RUN] = True
        runs = _to_pylist(
            binary_array(offsets[is_run_start], content).cast(pa.large_string())
        )
        batches = (
            self._tokenise(runs[start : start + RUNS_PER_CALL])
            for start in range(0, len(runs), RUNS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(chain.from_iterable(batches)), np.int32)
        token_ends = np.cumsum(self._token_sizes[ids])
        return binary_array(4 * np.searchsorted(token_ends, offsets, "right"), ids)


def find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of interior word boundaries, with one entry per UTF-8 byte offset, including the end offset."""
    classes = np.frombuffer(content.tobytes().translate(BYTE_CLASSES), np.uint8)
    prev2 = classes[:-2]
    prev = classes[1:-1]
    curr = classes[2:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[2:-1] = (curr == SPACE) & (prev != SPACE) & (prev2 != WIDE_SPACE) | (
        curr == STOP
    ) & (prev == LETTER)
    return is_boundary


def _to_pylist(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()
