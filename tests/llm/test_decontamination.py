"""The q-gram filter has no false negatives, and only documents that overlap the benchmark are flagged."""

import random

import numpy as np
import pytest

from citegraph.llm import qgrams
from citegraph.llm.decontamination import (
    MatchSettings,
    decontaminate,
    find_contamination,
)
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.sessions import table

# Synthetic benchmark items.
ITEM = generate_text(901, 70).rstrip(".,")
OTHER_ITEM = generate_text(902, 9).rstrip(".,")


def make_benchmark_df(spark, *items):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", items))


def apply_random_edits(
    symbols: list, num_edits: int, rng: random.Random, alphabet
) -> list:
    symbols = list(symbols)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(symbols)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        symbols[position : position + num_deleted] = rng.choices(
            alphabet, k=num_inserted
        )
    return symbols


@pytest.mark.parametrize("seed", range(40))
def test_search_matches_full_alignment(seed, monkeypatch):
    monkeypatch.setattr(qgrams, "SYMBOLS_PER_STEP", 250)
    monkeypatch.setattr(qgrams, "HITS_PER_STEP", 100)
    monkeypatch.setattr(qgrams, "BANDS_PER_STEP", 16)
    rng = random.Random(seed)
    alphabet, q, error_rate = range(1, rng.choice([3, 5, 20])), *rng.choice(
        [(3, 0.2), (4, 0.15), (8, 0.1), (5, 0)]
    )
    passages = [rng.choices(alphabet, k=rng.randint(q, 50)) for _ in range(6)]
    variants = [
        apply_random_edits(passage, rng.randint(0, len(passage) // 5), rng, alphabet)
        for passage in passages
    ]
    text = [
        symbol
        for variant in variants
        for symbol in variant + rng.choices(alphabet, k=rng.choice([0, 50]))
    ]

    index = qgrams.QGramIndex(
        [np.array(passage, np.uint32) for passage in passages], q, error_rate
    )
    actual = {}
    for passage_id, edits, start, end in index.search(np.array(text, np.uint32)):
        assert (
            plain.compute_edit_distance(
                passages[passage_id], text[max(start, 0) : end], anywhere=False
            )
            <= edits
        )
        actual[passage_id] = min(edits, actual.get(passage_id, edits))
    min_edits = [plain.compute_edit_distance(passage, text) for passage in passages]
    assert actual == {
        passage_id: edits
        for passage_id, edits in enumerate(min_edits)
        if edits <= index.budgets[passage_id]
    }


@pytest.mark.parametrize(
    "matching",
    [MatchSettings(), MatchSettings(passages_per_block=4)],
    ids=["one block", "blocks"],
)
def test_finds_exact_partial_and_fuzzy_matches(spark, matching):
    prefix = "\N{GRINNING FACE} -- "
    long_prefix = generate_text(5, 40_000) + " "
    rows = [
        (1, f"{prefix}{ITEM}. {generate_text(1)} {ITEM}"),
        (2, ITEM.upper().replace(" ", " |\n ")),
        (
            3,
            "".join(apply_random_edits(ITEM, len(ITEM) // 14, random.Random(0), "xyz")),
        ),
        (4, f"{generate_text(4)} {ITEM[100:240]} {generate_text(44)}"),
        (5, long_prefix + OTHER_ITEM),
        (6, ITEM[:40]),
        (7, ITEM[40:80]),
        (8, " ".join(sorted(ITEM.split()))),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        (1, ITEM),
        (1, ITEM),
        (None, OTHER_ITEM),
        (3, None),
        (4, ""),
        (5, "ka lo"),
    )
    matches = find_contamination(
        make_documents_df(spark, rows + rows[:1]), benchmark_df, matching
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in matches) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, None),
    ]
    by_id = {row.doc_id: row for row in matches}
    assert by_id[1][2:] == (1.0, 0, len(prefix), len(prefix + ITEM))
    assert by_id[5][2:] == (1.0, 0, len(long_prefix), len(long_prefix + OTHER_ITEM))
    assert by_id[2].coverage == 1 and by_id[3].edits > 0 and by_id[4].coverage < 0.5


def test_drops_only_contaminated_rows(spark, odd_docs):
    clean_rows = [row for row in make_edge_case_rows() if row[1] != generate_text(6)]
    expected = with_conflicting_columns(make_documents_df(spark, clean_rows)).collect()
    assert_rows(
        decontaminate(odd_docs, make_benchmark_df(spark, (1, generate_text(6)))),
        expected,
    )


def test_repetitive_text_matches_repetitive_item_once(spark, odd_docs):
    assert_rows(
        find_contamination(odd_docs, make_benchmark_df(spark, (1, "a" * 60))),
        [(11, 1, 1.0, 0, 0, 60)],
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert_rows(find_contamination(no_docs, make_benchmark_df(spark, (1, ITEM))), [])
    assert_rows(find_contamination(odd_docs, make_benchmark_df(spark)), [])


@pytest.mark.parametrize(
    "bad", [{"q": 0}, {"q": 30}, {"error_rate": 0.2}, {"error_rate": -0.1}]
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        MatchSettings(**bad)
