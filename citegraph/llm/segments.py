"""Maximal-scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expm1, log, when


class Segment(NamedTuple):
    """A half-open index range [``first``, ``stop``) and the sum of its scores."""

    first: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    """A segment, its boundary prefix sums and the index of the nearest earlier candidate with a lower ``before``."""

    first: int
    stop: int
    before: float
    after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal positive-scoring segments in order: the best one, then recursively those on either side.

    Runs in linear time (Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring
    subsequences", 1999). If nested segments have equal scores, the shorter one is returned.
    """
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_Candidate] = []
    for index, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, lower_index = index, len(candidates) - 1
        while True:
            while lower_index >= 0 and candidates[lower_index].before >= start_sum:
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].after >= end_sum:
                break
            predecessor = candidates[lower_index]
            del candidates[lower_index:]
            start = predecessor.first
            start_sum = predecessor.before
            lower_index = predecessor.lower
        candidates.append(_Candidate(start, index + 1, start_sum, end_sum, lower_index))
    return [
        Segment(candidate.first, candidate.stop, candidate.after - candidate.before)
        for candidate in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """A null model that expects ``rate * n * exp(-decay * s)`` segments scoring at least s in n elements.

    The maximum score therefore follows a Gumbel distribution (Karlin and Altschul, "Methods for assessing the
    statistical significance of molecular sequence features by using general scoring schemes", 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, elements: float, segments: float, total_score: float
    ) -> ExtremeValueDistribution:
        """Fit the distribution by maximum likelihood to segments observed in background sequences.

        A pseudocount of one segment with score 1 smooths small samples, as log-odds have a theoretical decay of 1.
        """
        return cls((segments + 1) / (elements + 1), (segments + 1) / (total_score + 1))

    def surprise(self, score: Column, elements: Column) -> Column:
        """Return the negative log p-value of a segment ``score`` in a background sequence of length ``elements``."""
        log_expected = log(self.rate * elements) - self.decay * score
        # A tiny expected count approximates the p-value but may underflow a double, so stay in log space.
        return -when(log_expected < -30, log_expected).otherwise(
            log(-expm1(-exp(log_expected)))
        )
