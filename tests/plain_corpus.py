"""Pure-Python reference implementation of the impact pipeline, independent of the library and its SQL."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests import brute_force

PERIOD_FORMATTERS = {
    "month": lambda day: f"{day:%Y-%m}",
    "quarter": lambda day: f"{day.year}-{(day.month + 2) // 3}",
    "year": lambda day: f"{day.year}",
}


def group_by(
    rows: Iterable, key_fn: Callable, value_fn: Callable = lambda row: row
) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(value_fn(row))
    return dict(groups)


def with_fields(row: SimpleNamespace, **fields) -> SimpleNamespace:
    return SimpleNamespace(**vars(row) | fields)


def parse_date(text: str, digits_pattern: str) -> date | None:
    match = re.fullmatch(f"([0-9]{{4}})-({digits_pattern})-({digits_pattern})", text)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def floor_date(text: str) -> date | None:
    month = text[5:7] if len(text) >= 7 else "01"
    day = text[8:10] if len(text) >= 10 else "01"
    return parse_date(f"{text[:4]}-{month}-{day}", "[0-9]{2}")


def impute_date(article: SimpleNamespace, seed: int = 42) -> date | None:
    text = article.publication_date or ""
    id_hash = int(hashlib.md5(f"{seed}:{article.id}".encode()).hexdigest()[:8], 16)
    imputed_parts = [f"-{1 + id_hash // 28 % 12}", f"-{1 + id_hash % 28}"][
        text.count("-") :
    ]
    return parse_date(text + "".join(imputed_parts), "[0-9]{1,2}")


def parse_numeric_id(article: SimpleNamespace) -> int:
    return int(article.id.removeprefix("pub."))


def compute_rolling_z_scores(
    rows: list, metric: str = "influence_score"
) -> list[SimpleNamespace]:
    """Sort rows by date and add their ``position``, the window ``width`` and their ``z`` score (None if undefined)."""
    rows = sorted(rows, key=lambda row: (row.day, row.id))
    width = max(
        Counter(PERIOD_FORMATTERS["quarter"](row.day) for row in rows).values(),
        default=0,
    )
    values = [getattr(row, metric) for row in rows]
    window_stats = (
        brute_force.compute_window_stats(values, position, width)
        for position in range(len(rows))
    )
    scores = [
        (value - mean) / stddev if stddev else None
        for value, (mean, stddev) in zip(values, window_stats)
    ]
    return [
        with_fields(row, position=position, width=width, z=scores[position])
        for position, row in enumerate(rows)
    ]


def normalised(rows: list) -> list[SimpleNamespace]:
    scored = [row for row in compute_rolling_z_scores(rows) if row.z is not None]
    min_z, max_z = (
        agg_fn((row.z for row in scored), default=0) for agg_fn in (min, max)
    )
    return [
        with_fields(row, scaled=(row.z - min_z) / (max_z - min_z or 1) + 1e-13)
        for row in scored
    ]


class ReferenceCorpus:
    """Load the input tables from a directory and compute the expected pipeline results."""

    def __init__(self, data_dir: str, table_suffixes: tuple[str, ...] = ("",)):
        self.folder = data_dir
        self.publications = [
            row
            for suffix in table_suffixes
            for row in self.table(f"publications{suffix}")
        ]
        self.citations = [
            row for suffix in table_suffixes for row in self.table(f"citations{suffix}")
        ]
        article_rows = (
            row for row in self.publications if row.publication_type == "article"
        )
        self.articles = [
            with_fields(row, floor=floor_date(row.publication_date or ""))
            for row in article_rows
        ]
        self.records = group_by(self.articles, lambda row: row.id)
        self.floors = group_by(
            (row for row in self.articles if row.floor),
            parse_numeric_id,
            lambda row: row.floor,
        )
        self.links = [
            (citing, cited)
            for row in self.citations
            for citing in self.records.get(row.pub_id, [])
            for cited in self.records.get(row.cited_id, [])
            if citing.floor and cited.floor and cited.floor < citing.floor
        ]
        self.edges = [
            (parse_numeric_id(citing), parse_numeric_id(cited))
            for citing, cited in self.links
        ]
        self.vertices = brute_force.get_vertices(self.edges)
        self.out_degree, self.in_degree = (
            Counter(edge[endpoint] for edge in self.edges) for endpoint in (0, 1)
        )

    def table(self, name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def scores(self) -> dict[int, float]:
        return brute_force.pagerank(self.edges, 0.5)

    def ranked(self, seed: int = 42) -> list[SimpleNamespace]:
        work_dates = (
            (parse_numeric_id(row), day)
            for row in self.articles
            if (day := impute_date(row, seed))
        )
        return [
            SimpleNamespace(
                id=work_id,
                day=day,
                influence_score=self.scores[work_id],
                in_degree=self.in_degree[work_id],
            )
            for work_id, day in work_dates
            if work_id in self.scores
        ]

    @cached_property
    def adjusted(self) -> list[SimpleNamespace]:
        return normalised(self.ranked())

    @cached_property
    def standings(self) -> dict[str, SimpleNamespace]:
        """Map each scored work's raw id to its earliest row, with its max ``z``, rank (``place``) and ``percentile``."""
        rows_by_work = group_by(self.adjusted, lambda row: row.id).values()
        works = [
            with_fields(rows[0], z=max(row.z for row in rows)) for rows in rows_by_work
        ]
        rounded_scores = [round(work.z, 6) for work in works]
        higher_counts = [
            sum(other > score for other in rounded_scores) for score in rounded_scores
        ]
        ranked_works = (
            with_fields(w, place=1 + n, percentile=(len(works) - n) / len(works))
            for w, n in zip(works, higher_counts)
        )
        return {f"pub.{work.id}": work for work in ranked_works}

    @cached_property
    def journals(self) -> dict[int, int]:
        journals_by_work = group_by(
            (row for row in self.articles if row.journal_id is not None),
            parse_numeric_id,
            lambda r: r.journal_id,
        )
        return {
            work_id: min(journal_ids)
            for work_id, journal_ids in journals_by_work.items()
        }

    def outputs(self, group_col: str) -> dict[int, set[str]]:
        pub_ids_by_key = group_by(
            self.table("grant_outputs"),
            lambda row: getattr(row, group_col),
            lambda row: row.pub_id,
        )
        return defaultdict(
            set, {key: set(pub_ids) - {None} for key, pub_ids in pub_ids_by_key.items()}
        )

    def scored(self, raw_ids: set[str]) -> list[SimpleNamespace]:
        return [
            self.standings[raw_id] for raw_id in raw_ids if raw_id in self.standings
        ]
