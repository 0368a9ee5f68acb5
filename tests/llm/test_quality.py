"""Tests for quality counts against a brute-force reference, and for per-group thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from citegraph.llm import quality, quantile_sketch
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.sessions import table


def make_pipe_delimited_text(seed: int) -> str:
    return generate_text(seed).replace(" ", "| ")


def test_counts_match_reference_on_edge_cases(spark, odd_docs):
    extra_rows = [
        (20, "a b c a b c d a b\nx\n \n \nx\nx\r\n#*$ %&|<>"),
        (21, "z z z z"),
        (22, "ab c d a bc d"),
    ]
    docs = odd_docs.unionByName(
        make_documents_df(spark, extra_rows), allowMissingColumns=True
    )
    counts = [
        (doc_id, *plain.compute_quality_counts(text))
        for doc_id, text, *_ in make_edge_case_rows() + extra_rows
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in counts]
    quality_df = quality.assess_quality(docs)
    assert_rows(
        quality_df.select("doc_id", *quality.COUNT_COLUMNS[:5], "base_failed"), expected
    )
    assert_rows(
        quality_df.where("kept").select("doc_id"),
        [(6,), (6,), (6,), (None,), (None,), (10,)],
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    text = " ".join(map(str, range(400_000)))
    df = make_documents_df(spark, [(1, text)]).selectExpr("split(text, ' ') AS words")
    for name, expr in quality.REPEAT_DETECTION_EXPRS.items():
        df = df.withColumn(name, F.expr(expr))
    candidates, repeats = df.select("suspects", "repeats").first()
    assert candidates and not repeats


def test_counts_non_ascii_character_classes(spark):
    docs = make_documents_df(
        spark,
        [
            (
                1,
                "Éa\N{NO-BREAK SPACE}B\x85é\x0b#7\x1c e\N{COMBINING ACUTE ACCENT}\N{SNAKE}",
            )
        ],
    )
    assert_rows(
        quality.measure(docs).select("n_words", "n_symbols", "n_capitals", "n_others"),
        [(3, 1, 2, 6)],
    )


def test_uses_per_group_thresholds_with_fallback_for_small_groups(strained):
    valid_rows = [(n, generate_text(n), "aa", "news") for n in range(400)]
    valid_rows += [
        (1000 + n, make_pipe_delimited_text(n), "aa", None) for n in range(100)
    ]
    valid_rows += [
        (2000, generate_text(1), "aa", "tiny"),
        (2001, generate_text(2), None, None),
    ]
    low_quality_rows = [
        (3000, make_pipe_delimited_text(1), "aa", "news"),
        (3001, make_pipe_delimited_text(1), "aa", "tiny"),
        (3002, make_pipe_delimited_text(1), "zz", "tiny"),
    ]
    low_quality_rows += [
        (7, generate_text(3).upper(), "aa", "news"),
        (None, generate_text(4, 49), "aa", "news"),
        (3003, None, None, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(strained, valid_rows + low_quality_rows)
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(
        filtered_df,
        with_conflicting_columns(make_documents_df(strained, valid_rows)).collect(),
    )


def test_sketches_merge_losslessly_and_stay_within_error_bound(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 1700)]
    )
    df = table(
        spark,
        "part int, value double",
        [(n % 7, value) for n, value in enumerate([*values, None])],
    )
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["part"], col("value")), []
    )
    assert_rows(merged, quantile_sketch.build_sketches(df, [], col("value")).collect())
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged, [], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert count == 2000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_empty_table(no_docs):
    assert_rows(quality.assess_quality(no_docs), [])
