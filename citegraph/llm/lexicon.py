"""Word log-odds for toxic versus clean text.

Counts are smoothed with Dirichlet priors, following Monroe, Colaresi and Quinn, "Fightin' words", 2008.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    log,
    struct,
    try_divide,
)

from citegraph.functions.columns import aliased_exprs
from citegraph.runtime.checkpoints import materialise

# Each word also counts towards its prefixes (marked with a trailing "*"), so scores generalise to unseen word forms.
STEM_LENGTHS = (4, 5, 6)

# Background words must score below zero, otherwise a toxic passage would extend indefinitely.
MAX_BACKGROUND_SCORE = -0.005

CLASS_PREDICATES = {"toxic": "is_toxic", "clean": "NOT is_toxic"}


@dataclass(frozen=True)
class LexiconSettings:
    """Smoothing and term selection settings.

    ``prior`` is the Dirichlet pseudo-count per word, split between the classes in proportion to their size.
    A word or stem gets its own score if its likelihood-ratio statistic is at least ``min_evidence``
    (p = 0.001), its absolute log-odds are at least ``min_log_odds``, and it ranks in the top ``size`` terms
    by that statistic. All other terms are pooled into a single background score.
    """

    prior: float = 1.0
    min_evidence: float = 10.83
    min_log_odds: float = 2.0
    size: int = 100_000


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of words and stems in descending order of evidence, with a background score for all other words."""

    log_odds: dict[str, float]
    background: float

    def scores(self, words: pa.Array) -> np.ndarray:
        """Score each word using its highest-ranked whole-word or stem entry."""
        entries, values = self._arrays
        encoded = words.cast(pa.string()).dictionary_encode()
        stems = (
            pc.utf8_slice_codeunits(encoded.dictionary, 0, length)
            for length in STEM_LENGTHS
        )
        forms = [
            encoded.dictionary,
            *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
        ]
        entry_indices = np.minimum.reduce(
            [
                pc.index_in(form, entries).fill_null(len(entries)).to_numpy()
                for form in forms
            ]
        )
        return values[entry_indices][encoded.indices.to_numpy()]

    @cached_property
    def _arrays(self) -> tuple[pa.Array, np.ndarray]:
        return pa.array(list(self.log_odds), pa.string()), np.array(
            [*self.log_odds.values(), self.background]
        )


def train_lexicons(
    occurrences_df: DataFrame, num_folds: int, settings: LexiconSettings
) -> list[Lexicon]:
    """Train one lexicon per held-out fold, followed by one on all the data.

    The input must have the columns ``word``, ``is_toxic``, ``weight`` and ``fold``.
    """
    splits = range(num_folds + 1)
    count_exprs = {
        f"{name}_{split}": f"sum(IF({condition} AND fold != {split}, weight, 0))"
        for split in splits
        for name, condition in CLASS_PREDICATES.items()
    }
    # Round so that results do not depend on floating-point summation order.
    sum_exprs = {name: f"round(sum({name}), 6)" for name in count_exprs}
    word_counts = materialise(
        occurrences_df.groupBy("word").agg(*aliased_exprs(**count_exprs)), **sum_exprs
    )
    if not word_counts.rows:
        return [Lexicon({}, MAX_BACKGROUND_SCORE) for _ in splits]

    stems = (
        f"IF(length(word) >= {length}, concat(left(word, {length}), '*'), NULL)"
        for length in STEM_LENGTHS
    )
    terms_df = word_counts.frame.withColumn(
        "entry", expr(f"explode(array(word, {', '.join(stems)}))")
    )
    class_sizes = [
        (word_counts.totals[f"toxic_{split}"], word_counts.totals[f"clean_{split}"])
        for split in splits
    ]
    statistics = array(
        *(
            _compute_term_statistics(split, *class_sizes[split], settings.prior)
            for split in splits
        )
    )
    scored_df = (
        terms_df.where("entry IS NOT NULL")
        .groupBy("entry")
        .agg(*aliased_exprs(**sum_exprs))
        .select("entry", inline(statistics))
    )
    significant_terms = materialise(
        scored_df.where(
            f"evidence >= {settings.min_evidence} AND abs(log_odds) >= {settings.min_log_odds}"
        )
    )

    def build_lexicon(split: int) -> Lexicon:
        rows = (
            significant_terms.frame.where(f"view = {split}")
            .orderBy(desc("evidence"), "entry")
            .limit(settings.size)
            .collect()
        )
        whole_words = [row for row in rows if not row.entry.endswith("*")]
        background_rates = [
            1 - sum(row[name] for row in whole_words) / (size + 1)
            for name, size in zip(CLASS_PREDICATES, class_sizes[split])
        ]
        background = min(
            math.log(background_rates[0] / background_rates[1]), MAX_BACKGROUND_SCORE
        )
        return Lexicon({row.entry: row.log_odds for row in rows}, background)

    return [build_lexicon(split) for split in splits]


def _compute_term_statistics(
    split: int, toxic_size: float, clean_size: float, prior: float
) -> Column:
    """Return a term's counts, posterior log-odds and likelihood-ratio statistic. Log-odds require both classes."""
    toxic, clean = counts = [col(f"{name}_{split}") for name in CLASS_PREDICATES]
    class_fractions = [
        size / (toxic_size + clean_size or 1) for size in (toxic_size, clean_size)
    ]
    rates = [
        try_divide(count, lit(fraction))
        for count, fraction in zip(counts, class_fractions)
    ]
    log_odds = log((rates[0] + prior) / (rates[1] + prior))
    terms = [
        count * log(try_divide(rate, toxic + clean))
        for count, rate in zip(counts, rates)
    ]
    evidence = 2 * sum(coalesce(term, lit(0)) for term in terms)
    fields = {
        "view": lit(split),
        "toxic": toxic,
        "clean": clean,
        "log_odds": log_odds,
        "evidence": evidence,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))
