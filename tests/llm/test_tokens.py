"""Test encoding against reference tokenizer libraries, and lossless round trips through decoding and token files."""

import json
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citegraph.errors import MissingTableError
from citegraph.llm import byte_bpe, varbyte
from citegraph.llm.json_tokenizer import JsonTokenizer
from citegraph.llm.queries import (
    MULTILINGUAL_RANKS,
    TRAINING_TOKENIZER,
    resolve_tokenizer_path,
)
from citegraph.llm.token_files import decode_file, read_token_files, write_token_files
from citegraph.llm.word_cache import WordCache
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

WHITESPACE_CHARS = [
    chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"    .,!?'<|",
    "the",
    "'s",
    "'ll",
    "A",
    "12",
    "é",
    "漢",
    "\x00",
    "\N{SNAKE}",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(max_codepoint=0x7FF)).map(
        "".join
    ),
    max_size=6,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def bpe() -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe.from_rank_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def tokenizer() -> JsonTokenizer:
    return JsonTokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))


def get_reference_token_ids(
    text: str | None, name: str = TRAINING_TOKENIZER
) -> list[int]:
    return (
        plain.load_reference_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@given(texts=TEXTS_STRATEGY)
@settings(deadline=None, database=None, max_examples=300)
def test_encoding_matches_reference_libraries(bpe, tokenizer, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        plain.load_multilingual_encoding().encode_ordinary(text) for text in texts
    ]
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(get_reference_token_ids, texts)
    )


def test_bpe_handles_tied_merges_and_token_unreachable_by_merging():
    ranks = BYTE_RANKS | {b"aa": 256, b"xyz": 257, b"ba": 258, b"aaa": 259}
    texts = ["aaaaa baaa", "xyz", "xyzz"]
    expected = [
        plain.build_encoding_from_ranks(ranks).encode_ordinary(text) for text in texts
    ]
    assert (
        byte_bpe.ByteBpe.from_ranks(ranks).encode(pa.array(texts)).to_pylist()
        == expected
    )
    assert expected[1] == [257]


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"aa": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        byte_bpe.ByteBpe.from_ranks(ranks)


def test_full_cache_does_not_affect_encoding():
    cache = WordCache(
        lambda texts: [list(text.encode()) for text in texts],
        np.ones(256, int),
        capacity=10,
    )
    for text in (generate_text(1), generate_text(2), generate_text(1)):
        assert cache.encode(pa.array([text])).to_pylist() == [list(text.encode())]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = JsonTokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    texts = ["Some  Words, here.", ""]
    assert word_tokenizer.encode(pa.array(texts)).to_pylist() == [
        get_reference_token_ids(text, "word_bpe_49k.json") for text in texts
    ]


def test_encodes_and_decodes_edge_case_rows(bpe, odd_docs, no_docs):
    texts = [(row, row.text or "") for row in odd_docs.collect()]
    expected = [
        (*row, plain.load_multilingual_encoding().encode_ordinary(text), text.encode())
        for row, text in texts
    ]
    assert_rows(byte_bpe.decode(byte_bpe.encode(odd_docs, bpe), bpe), expected)
    assert_rows(
        byte_bpe.encode(
            odd_docs.selectExpr("*", "0 AS token_ids"), bpe, round_trip=True
        ),
        expected,
    )
    assert_rows(byte_bpe.encode(no_docs, bpe), [])


def test_nulls_decode_to_empty_bytes(spark, bpe):
    tokens_df = spark.sql("SELECT explode(array(NULL, array(NULL, 64))) AS token_ids")
    assert_rows(byte_bpe.decode(tokens_df, bpe).select("decoded"), [(b"",), (b"a",)])


def test_varbyte_encodes_known_values():
    control, data = varbyte.encode(np.array([1, 0x0200, 0x030000, 0x04000000]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00],
        [1, 0, 2, 0, 0, 3, 0, 0, 0, 4],
    )


@given(
    st.lists(
        st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24])
        | st.integers(0, 2**32 - 1)
    )
)
@settings(deadline=None, database=None)
def test_varbyte_round_trip(values):
    assert varbyte.decode(*varbyte.encode(np.array(values * 4))).tolist() == values * 4


def test_token_files_store_all_rows_sorted_by_doc_id(spark, tokenizer, tmp_path):
    rows = make_edge_case_rows() + [
        (n * 37 % 101 + 20, generate_text(n, n)) for n in range(101)
    ]
    output_dir = tmp_path / "with space"
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, rows)),
        str(output_dir),
        tokenizer,
        2,
        tokens_per_file=20_000,
    )
    # Simulate a partial file left by a failed task.
    (output_dir / "0000000-0000-failed.tokens").write_text("cut off")

    stored = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*get_reference_token_ids(text), 2]) for doc_id, text, *_ in rows
    ]
    assert sorted(((row.doc_id, row.token_ids) for row in stored), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.token_ids) for row in stored[:-1]), initial=0)
    )

    token_counts = Counter(token for _, ids in expected for token in ids)
    ids_by_rank = json.loads((output_dir / "corpus.json").read_text())["ids_by_rank"]
    assert ids_by_rank[: len(token_counts)] == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    contents = [
        path.read_bytes()
        for path in sorted(output_dir.glob("*.tokens"))
        if "failed" not in path.name
    ]
    locally_decoded_ids = [
        ids
        for content in contents
        for _, ids in decode_file(content, np.array(ids_by_rank))
    ]
    assert np.concatenate(locally_decoded_ids).tolist() == [
        token for row in stored for token in row.token_ids
    ]
    assert sum(map(len, contents)) < 1.5 * token_counts.total()


def test_token_files_handle_missing_empty_and_existing_output(
    spark, tokenizer, no_docs, tmp_path
):
    with pytest.raises(MissingTableError):
        read_token_files(spark, str(tmp_path))
    write_token_files(no_docs, str(tmp_path), tokenizer, 2)
    assert_rows(read_token_files(spark, str(tmp_path)), [])
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path), tokenizer, 2)
