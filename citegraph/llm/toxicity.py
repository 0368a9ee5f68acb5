"""Toxic passage detection and document-level toxicity scoring.

Each word is scored by its log-odds in toxic versus clean text. A scan finds the maximal-scoring segments,
so that one abusive paragraph is not diluted by a long, otherwise clean document. Each segment is then tested
against the null distribution for clean text of the same length, so that length alone does not inflate scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    exp,
    explode,
    get,
    greatest,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from citegraph.functions.columns import aliased_exprs, require_columns
from citegraph.llm.documents import sanitize_text, temp_column_name
from citegraph.llm.lexicon import Lexicon, LexiconSettings, train_lexicons
from citegraph.llm.segments import ExtremeValueDistribution, maximal_segments
from citegraph.llm.spans import bind_once, match_spans, array_or_empty
from citegraph.llm.workers import add_columns
from citegraph.operators.joins import lookup_join, union_all
from citegraph.runtime.checkpoints import materialise

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

NUM_FOLDS = 4
SIGNATURE_WORDS = 5

SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct({"first": pa.int32(), "stop": pa.int32(), "score": pa.float64()})
)
SCAN_TYPE = "struct<n_words: int, segments: array<struct<first: int, stop: int, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores in clean text, and the Platt scaling coefficients."""

    lexicon: Lexicon
    chance: ExtremeValueDistribution
    significance: float
    intercept: float
    slope: float


def train_toxicity(
    examples: DataFrame,
    settings: LexiconSettings = LexiconSettings(),
    significance: float = 0.01,
) -> ToxicityModel:
    """Train on the ``text`` of rows whose ``toxic`` label is 0 or 1; other rows are ignored.

    A passage is significant if its p-value under the clean-text null distribution is at most ``significance``.
    Duplicates and near-duplicates share a total weight of 1, so that neutral words in a heavily duplicated toxic
    text do not look toxic. Calibration uses out-of-fold scores. If either class has no examples, no word is
    scored and all documents get the same probability.
    """
    require_columns(examples, ["text", "toxic"], "the table of examples")
    weighted = _assign_weights_and_folds(examples)
    occurrences = weighted.select(
        "is_toxic", "weight", "fold", explode(array_distinct(_words())).alias("word")
    )
    *fold_lexicons, lexicon = train_lexicons(occurrences, NUM_FOLDS, settings)

    def clean_weighted_sum(expr: str) -> str:
        return f"coalesce(round(sum(IF(is_toxic, 0, weight * {expr})), 6), 0)"

    fold_scans = [
        _scan(weighted.where(f"fold = {fold}"), fold_lexicon, "scan")
        for fold, fold_lexicon in enumerate(fold_lexicons)
    ]
    scanned = materialise(
        union_all(fold_scans).select("is_toxic", "weight", "scan"),
        elements=clean_weighted_sum("scan.n_words"),
        segments=clean_weighted_sum("size(scan.segments)"),
        total_score=clean_weighted_sum(
            "aggregate(scan.segments.score, 0D, (a, b) -> a + b)"
        ),
    )
    null_dist = ExtremeValueDistribution.fit(**scanned.totals)
    # Rounding limits the log-surprisal to a few thousand distinct values, regardless of the number of examples.
    log_surprisal = F.round(
        _compute_log_surprisal(col("scan"), null_dist, significance), 2
    )
    histogram = (
        scanned.frame.groupBy(log_surprisal, "is_toxic")
        .agg(F.round(F.sum("weight"), 6))
        .collect()
    )
    coefs = _fit_platt_scaling(
        *np.array(sorted(map(tuple, histogram)), float).reshape(-1, 3).T
    )
    return ToxicityModel(lexicon, null_dist, significance, *coefs)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that ``text`` is toxic, and its significant ``toxic_passages``.

    Each passage has a ``start``, an ``end``, a summed log-odds ``score`` and a ``p_value``. A text with no
    positive-scoring word, such as an empty one, gets the minimum probability and no passages.
    """
    require_columns(docs, ["text"], "the document table")
    scan_name = temp_column_name()
    scan = col(scan_name)

    def p_value(segment: Column) -> Column:
        return exp(-model.chance.surprise(segment["score"], scan["n_words"]))

    def build_passages(words: Column) -> Column:
        def to_passage(segment: Column) -> Column:
            bounds = words[segment["first"]]["start"].alias("start"), words[
                segment["stop"] - 1
            ]["end"].alias("end")
            return struct(
                *bounds,
                segment["score"].alias("score"),
                p_value(segment).alias("p_value"),
            )

        return transform(significant, to_passage)

    significant = F.filter(
        scan["segments"], lambda segment: p_value(segment) <= model.significance
    )
    passages = array_or_empty(
        size(significant) > 0,
        bind_once(match_spans(sanitize_text(), WORD_PATTERN), build_passages),
    )
    log_odds = model.intercept + model.slope * _compute_log_surprisal(
        scan, model.chance, model.significance
    )
    results = {"toxicity": 1 / (1 + exp(-log_odds)), "toxic_passages": passages}
    return _scan(docs, model.lexicon, scan_name).withColumns(results).drop(scan_name)


def _words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(WORD_PATTERN), 0)


def _assign_weights_and_folds(examples: DataFrame) -> DataFrame:
    """Assign a ``weight`` and ``fold`` to valid examples by MinHash signature, which near-duplicates usually share."""

    def min_hash(words: Column) -> Column:
        def shingle_hash(_: Column, start: Column) -> Column:
            return xxhash64(
                *(get(words, start + offset) for offset in range(SIGNATURE_WORDS))
            )

        return coalesce(array_min(transform(words, shingle_hash)), lit(0))

    label = col("toxic").cast("int")
    signature = bind_once(_words(), min_hash).alias("signature")
    hashed = materialise(
        examples.where(label.isin(0, 1)).select(
            "text", (label == 1).alias("is_toxic"), signature
        )
    )
    duplicate_counts = (
        hashed.frame.groupBy("is_toxic", "signature").count().where("count > 1")
    )
    weight_and_fold = aliased_exprs(
        weight="1 / coalesce(count, 1)", fold=f"pmod(signature, {NUM_FOLDS})"
    )
    return lookup_join(
        hashed.frame, duplicate_counts, ["is_toxic", "signature"], "left"
    ).select("text", "is_toxic", *weight_and_fold)


def _scan(docs: DataFrame, lexicon: Lexicon, name: str) -> DataFrame:
    return add_columns(
        docs, _words(), lexicon, partial(_scan_words, name), f"{name} {SCAN_TYPE}"
    )


def _scan_words(name: str, lexicon: Lexicon, words: pa.ListArray) -> pa.StructArray:
    scores = lexicon.scores(words.flatten())
    offsets = words.offsets.to_numpy()
    segments = [
        maximal_segments(scores[start:stop])
        for start, stop in pairwise(offsets - offsets[0])
    ]
    scans = pa.StructArray.from_arrays(
        [words.value_lengths(), pa.array(segments, SEGMENTS_ARROW_TYPE)],
        ["n_words", "segments"],
    )
    return pa.StructArray.from_arrays([scans], [name])


def _compute_log_surprisal(
    scan: Column, null_dist: ExtremeValueDistribution, significance: float
) -> Column:
    """Return log1p of the total surprisal of significant segments, or of the maximum if none is significant."""
    surprisals = transform(
        scan["segments"],
        lambda segment: null_dist.surprise(segment["score"], scan["n_words"]),
    )
    significant = F.filter(
        surprisals, lambda surprisal: surprisal >= -math.log(significance)
    )
    return log1p(
        greatest(
            aggregate(significant, lit(0.0), lambda acc, x: acc + x),
            array_max(surprisals),
        )
    )


def _fit_platt_scaling(
    scores: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression of the labels on the scores; return the intercept and non-negative slope.

    The targets are smoothed away from 0 and 1, which keeps the fit finite if the classes are separable (Platt,
    "Probabilistic outputs for support vector machines", 1999).
    """
    toxic_weight = weights @ is_toxic
    clean_weight = weights @ (1 - is_toxic)
    intercept_only = np.array(
        [math.log((toxic_weight + 0.5) / (clean_weight + 1)), 0.0]
    )
    targets = np.where(
        is_toxic, (toxic_weight + 1) / (toxic_weight + 2), 1 / (clean_weight + 2)
    )
    design = np.column_stack([np.ones_like(scores), scores])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = intercept_only
    for _ in range(50):
        predicted = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (
            weights * predicted * (1 - predicted)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (targets - predicted)))
        coefs = min((coefs + step / 2**halvings for halvings in range(20)), key=loss)
    intercept, slope = coefs if coefs[1] > 0 else intercept_only
    return float(intercept), float(slope)
