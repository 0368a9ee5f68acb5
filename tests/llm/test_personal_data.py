"""Tests for PII seed matching, context-based discovery and redaction. All identifiers are synthetic."""

import random

from citegraph.llm.personal_data import BootstrapSettings, find_personal_data, redact
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    "a@b.c",
    "_d@e.f",
    "1.2.3.4",
    "256",
    "007",
    CARD_NUMBER,
    "+1 (555) 010-0199",
    *"..--  +@()12x%é\N{GRINNING FACE}",
]

# Seed matches bootstrap "call _". Its local numbers bootstrap "pager _", the only pattern that finds "(030) 1234-77".
PHONE_NUMBER_TEXTS = [f"Please call +1 555 010 01{n:02} today" for n in range(30)]
PHONE_NUMBER_TEXTS += [f"please call 555-020{n} today" for n in range(8)]
PHONE_NUMBER_TEXTS += [f"my pager: 555-020{n}" for n in range(8)] + [
    "My pager (030) 1234-77",
    "unrelated mention 555-0203",
]
PHONE_NUMBER_TEXTS += [f"order number 555-090{n} shipped" for n in range(9)] + [
    "order number +1 555 010 0100 shipped"
] * 200


def run_pattern_discovery(spark, settings):
    result = find_personal_data(
        make_documents_df(spark, enumerate(PHONE_NUMBER_TEXTS)), settings
    )
    spans = [
        (doc_id, span)
        for doc_id, doc_spans in result.spans.collect()
        for span in doc_spans
        if not span.is_seed
    ]
    return (
        sorted(
            (span.kind, PHONE_NUMBER_TEXTS[doc_id][span.start : span.end])
            for doc_id, span in spans
        ),
        result.patterns,
    )


def test_seed_spans_match_reference_on_edge_cases_and_random_rows(spark):
    rng = random.Random(0)
    rows = [row[:2] for row in make_edge_case_rows()] + [
        (20, "write to a.b@example.org or 10.0.0.1; " * 3000)
    ]
    rows += [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=12))) for n in range(100, 900)]
    spans_df = find_personal_data(
        with_conflicting_columns(make_documents_df(spark, rows)),
        BootstrapSettings(iterations=1),
    ).spans
    actual = [
        (doc_id, sorted((s.kind, s.start, s.end) for s in spans if s.is_seed))
        for doc_id, spans in spans_df.collect()
    ]
    expected = [(doc_id, sorted(plain.personal_data(text))) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_bootstrapping_discovers_unseen_formats_iteratively(spark, strained):
    first_iteration_matches = sorted(
        ("phone", f"555-020{n}") for n in [*range(8), *range(8), 3]
    )
    assert (
        run_pattern_discovery(spark, BootstrapSettings(iterations=1))[0]
        == first_iteration_matches
    )

    matches, patterns = run_pattern_discovery(strained, BootstrapSettings())
    assert matches == [("phone", "(030) 1234-77"), *first_iteration_matches]
    accepted_patterns = {row.pattern for row in patterns.collect()}
    assert {
        "please call _",
        "pager _",
    } <= accepted_patterns and "order number _" not in accepted_patterns


def test_redaction_changes_only_pii_spans(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {
        f"{bom}\N{GRINNING FACE} x@example.org{bom}, {CARD_NUMBER}.": f"{bom}\N{GRINNING FACE} [EMAIL]{bom}, [CARD].",
        "10.0.0.1@example.org": "[EMAIL]",
        "+1 555 010 0199@example.org": "[PHONE][EMAIL]",
        f"{CARD_NUMBER} 10.0.0.1 end": "[CARD] [IP] end",
        "4111 1111 1111 1112 and 10.0.0.256": "4111 1111 1111 1112 and 10.0.0.256",
    }
    docs = with_conflicting_columns(
        make_documents_df(
            spark, make_edge_case_rows() + [(None, text) for text in cases] * 2
        )
    )
    redacted_df = redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert_rows(
        redacted_df,
        [(row[0], cases.get(row[1], row[1]), *row[2:]) for row in docs.collect()],
    )


def test_empty_table(no_docs):
    assert_rows(find_personal_data(no_docs).spans, [])
