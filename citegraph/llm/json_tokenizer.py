"""Text encoding with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from citegraph.llm.word_cache import WordCache, find_word_boundaries


@dataclass(frozen=True)
class JsonTokenizer:
    """A tokenizer stored as its JSON definition. It does not add special tokens, pad or truncate."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> JsonTokenizer:
        """Load a tokenizer from a local JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. The input must not contain nulls."""
        if self._words is None:
            return pa.array(
                _encode_full_texts(self._tokenizer, texts.to_pylist()),
                pa.list_(pa.int32()),
            )
        return self._words.encode(texts)

    def __reduce__(self) -> tuple:
        return JsonTokenizer, (self.definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache | None:
        """A word cache for plain byte-level BPE, whose tokens never cross the cache's word boundaries; otherwise None."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = {
            token["id"]: np.frombuffer(token["content"].encode(), np.uint8)
            for token in config["added_tokens"]
        }
        cache_incompatibilities = (
            config["normalizer"],
            (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE"),
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            any(
                self._tokenizer.token_to_id(char) is None
                for char in ByteLevel.alphabet()
            ),
            *map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            ),
            *(
                token[option]
                for token in config["added_tokens"]
                for option in ("lstrip", "rstrip", "single_word")
            ),
            *(
                find_word_boundaries(np.insert(content, 0, 0)).any()
                for content in added_tokens.values()
            ),
        )
        if any(cache_incompatibilities):
            return None
        token_sizes = np.zeros(self.largest_id + 1, np.int64)
        token_sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
        token_sizes[list(added_tokens)] = list(map(len, added_tokens.values()))
        return WordCache(partial(_encode_full_texts, self._tokenizer), token_sizes)


def _encode_full_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
