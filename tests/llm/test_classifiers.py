"""Tests for language identification and toxicity scoring on held-out synthetic text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from citegraph.llm import language
from citegraph.llm.language import LanguageModel, identify_language, train_languages
from citegraph.llm.segments import ExtremeValueDistribution, maximal_segments
from citegraph.llm.toxicity import score_toxicity, train_toxicity
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.texts import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.sessions import table

# Nonsense words used as placeholders for insults.
TOXIC_TEXT = "zorgle zorgled fwibble"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, generate_text(n, 200, lang), lang, "web")
        for lang in SYLLABLES
        for n in range(30)
    ]
    return with_conflicting_columns(
        make_documents_df(
            spark, rows + [(0, "12 34", "digits", "web"), *make_edge_case_rows()[:3]]
        )
    )


@pytest.fixture(scope="module")
def languages(examples) -> LanguageModel:
    return train_languages(examples)


def test_identifies_language_of_unseen_text(spark, languages):
    rows = [
        (n, generate_text(n, 40, lang).upper(), lang, "web")
        for lang in SYLLABLES
        for n in range(100, 120)
    ]
    rows.append(
        (0, generate_text(1, 600, "aa") + generate_text(2, 20_000, "bb"), "bb", "web")
    )
    predictions = identify_language(make_documents_df(spark, rows), languages)
    assert_rows(
        predictions.select("lang", "language"), [(row[2], row[2]) for row in rows]
    )


def test_training_ignores_duplicates_row_order_and_invalid_rows(examples, languages):
    assert set(languages.dictionaries) == set(SYLLABLES)
    assert train_languages(examples.union(examples).repartition(5)) == languages


def test_unknown_languages_and_texts_without_letters_are_undetermined(
    spark, languages, odd_docs
):
    unknown_df = make_documents_df(
        spark,
        [(20, "Αυτό το κείμενο δεν μοιάζει με καμία γνωστή γλώσσα."), (21, "12 + 3")],
    )
    predictions = identify_language(
        odd_docs.union(with_conflicting_columns(unknown_df)), languages
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) + 2 and all(
        0 <= row.lang_score <= 1 for row in predictions
    )
    by_id = {row.doc_id: (row.best_lang, row.language) for row in predictions}
    assert [by_id[doc_id] for doc_id in (1, 2, 3, 21)] == [("und", "und")] * 4
    assert (by_id[10], by_id[20]) == (("aa", "aa"), ("aa", "und"))


def test_predict_handles_ties_single_language_and_empty_model(no_docs):
    text = generate_text(1)
    assert LanguageModel({"y": text.encode(), "x": text.encode()}).predict(text) == (
        "x",
        0.5,
        0.0,
    )
    assert LanguageModel({"x": text.encode()}).predict(text)[:2] == ("x", 1.0)
    assert train_languages(no_docs).predict(text) == ("und", 0.0, 0.0)
    assert_rows(identify_language(no_docs, LanguageModel({})), [])


def test_rejects_oversized_dictionaries(examples, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="fewer languages"):
        train_languages(examples)


@given(st.lists(st.integers(-4, 4), max_size=25))
@settings(deadline=None, database=None, max_examples=400)
def test_maximal_segments_match_reference(scores):
    assert maximal_segments(np.array(scores, float)) == plain.find_maximal_segments(
        scores
    )


def test_surprisal_is_calibrated_on_random_segments(spark):
    rng = np.random.default_rng(0)
    segment_scores = [rng.exponential(2.0, rng.poisson(3)) for _ in range(4000)]
    null_model = ExtremeValueDistribution.fit(
        4000 * 500, sum(map(len, segment_scores)), float(sum(map(sum, segment_scores)))
    )
    max_scores_df = table(
        spark,
        "score double",
        [(scores.max(),) for scores in segment_scores if len(scores)],
    )
    significant_df = max_scores_df.where(
        null_model.surprise(col("score"), lit(500)) > -np.log(0.05)
    )
    assert significant_df.count() == pytest.approx(0.05 * 4000, rel=0.2)


def test_finds_all_toxic_passages_regardless_of_document_length(spark):
    rows = [(generate_text(n), 0) for n in range(300)] + [
        (f"{generate_text(n)} {TOXIC_TEXT} {generate_text(-n, 9)}", 1)
        for n in range(300, 340)
    ]
    rows += [(f"harmless gardening {generate_text(1000)} {TOXIC_TEXT}", 1)] * 300 + [
        (None, 1),
        ("", 0),
        (TOXIC_TEXT, None),
        (TOXIC_TEXT, 7),
    ]
    model = train_toxicity(
        with_conflicting_columns(table(spark, "text string, toxic int", rows))
    )

    long_text = f"İ\N{GRINNING FACE} {generate_text(2001, 20_000)} {TOXIC_TEXT.upper()}! {generate_text(2002, 20_000)} {TOXIC_TEXT}"
    cases = [
        (20, long_text),
        (21, "such zorgling, zorglish words"),
        (22, "harmless gardening"),
        (23, f"{TOXIC_TEXT} " * 20_000),
    ]
    scored = score_toxicity(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows() + cases)
        ),
        model,
    ).collect()
    assert len(scored) == len(make_edge_case_rows() + cases) and all(
        0 <= row.toxicity <= 1 for row in scored
    )
    assert sorted(
        row.doc_id for row in scored if row.toxicity >= 0.5 or row.toxic_passages
    ) == [20, 21, 23]
    (passages,) = [
        row.toxic_passages for row in scored if row.doc_id == 20 and row.toxicity >= 0.5
    ]
    assert [long_text[passage.start : passage.end] for passage in passages] == [
        TOXIC_TEXT.upper(),
        TOXIC_TEXT,
    ]


@pytest.mark.parametrize(
    "rows", [[], [(generate_text(1), 0)]], ids=["no examples", "one class"]
)
def test_predicts_non_toxic_without_positive_examples(spark, no_docs, rows):
    model = train_toxicity(table(spark, "text string, toxic int", rows))
    assert_rows(
        score_toxicity(make_documents_df(spark, [(1, TOXIC_TEXT)]), model).selectExpr(
            "toxicity < 0.5"
        ),
        [(True,)],
    )
    assert_rows(score_toxicity(no_docs, model), [])
