"""Naive reference implementations of the text operators."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import tiktoken
import xxhash
from tokenizers import Tokenizer

from citegraph.llm.queries import (
    MULTILINGUAL_RANKS,
    TRAINING_TOKENIZER,
    resolve_tokenizer_path,
)

Span = tuple[str, int, int]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_hamming_clusters(
    values: Iterable[int], max_distance: int
) -> dict[int, frozenset[int]]:
    """Map each 64-bit value to its connected component, linking values within Hamming distance ``max_distance``."""
    clusters: dict[int, frozenset[int]] = {}
    for value in set(values):
        adjacent = [
            members
            for other, members in clusters.items()
            if ((value ^ other) % 2**64).bit_count() <= max_distance
        ]
        merged = frozenset([value]).union(*adjacent)
        clusters.update(dict.fromkeys(merged, merged))
    return clusters


def compute_edit_distance(
    pattern: Sequence, text: Sequence, anywhere: bool = True
) -> int:
    """Return the edit distance to the best-matching substring, or to the full text if ``anywhere`` is false."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def find_secrets(text: str | None) -> list[Span]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_regex, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_data(text: str | None) -> list[Span]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = [
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    required_substrings = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if text and required_substrings[kind] in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_maximal_segments(
    scores: Sequence[float], offset: int = 0
) -> list[tuple[int, int, float]]:
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *find_maximal_segments(scores[:start], offset),
        best,
        *find_maximal_segments(scores[stop:], offset + stop),
    ]


def build_encoding_from_ranks(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def load_multilingual_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        resolve_tokenizer_path(MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    return build_encoding_from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@cache
def load_reference_tokenizer(name: str = TRAINING_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))
