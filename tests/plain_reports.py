"""Brute-force reference implementations that compute expected report rows. Each function is named after its query."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from functools import cache
from statistics import correlation, fmean, median

import pyarrow.parquet as pq

from tests import brute_force
from tests.plain_corpus import (
    PERIOD_FORMATTERS,
    ReferenceCorpus,
    impute_date,
    compute_rolling_z_scores,
    group_by,
    normalised,
    parse_numeric_id,
)

METRICS = {
    "in_degree": lambda row: row.in_degree,
    "influence_score": lambda row: round(row.influence_score, 12),
    "rescaled_pr": lambda row: round(row.z, 6),
}


def _mean(values) -> float | None:
    values = list(values)
    return fmean(values) if values else None


def _with_shares(counts: Counter) -> list[tuple]:
    """Return each ``(group, key)`` with its count and its share of the group total."""
    totals = {
        group: sum(n for (other, _), n in counts.items() if other == group)
        for group, _ in counts
    }
    return [
        (group, key, count, count / totals[group])
        for (group, key), count in counts.items()
    ]


def age_bias_profile(corpus):
    rows = sorted(corpus.adjusted, key=lambda row: (row.day, row.id, row.z))
    count = len(corpus.adjusted)
    bucket_sizes = Counter(40 * index // count for index in range(count))
    for name, metric in METRICS.items():
        top_indices = sorted(range(count), key=lambda index: -metric(rows[index]))[
            : math.ceil(count / 100)
        ]
        top_counts = Counter(40 * index // count for index in top_indices)
        yield from (
            (name, bucket, size, top_counts[bucket])
            for bucket, size in bucket_sizes.items()
        )


def milestone_recall(corpus):
    labelled_ids = {
        row.pub_id for row in corpus.table("expert_labels") if row.is_milestone
    }
    milestones = {work.id for work in corpus.scored(labelled_ids)}
    for name, metric in METRICS.items():
        ranked_works = sorted(
            corpus.standings.values(), key=lambda work: (-metric(work), work.id)
        )
        for percent in (1, 5, 10):
            top_k = math.ceil(len(ranked_works) * percent / 100)
            hit_count = sum(work.id in milestones for work in ranked_works[:top_k])
            yield name, percent, top_k, len(milestones), hit_count, hit_count / len(
                milestones
            )


def metric_agreement(corpus):
    def spearman(x, y):
        return (
            correlation(x, y, method="ranked")
            if len(set(x)) > 1 < len(set(y))
            else None
        )

    for year, rows in group_by(corpus.adjusted, lambda row: row.day.year).items():
        citations, raw, adjusted = (
            list(map(metric, rows)) for metric in METRICS.values()
        )
        yield year, len(rows), spearman(citations, raw), spearman(citations, adjusted)


def impact_percentiles(corpus):
    return [
        (work.id, work.day.year, work.z, work.place, work.percentile)
        for work in corpus.standings.values()
    ]


def funder_portfolio_impact(corpus):
    outputs = corpus.outputs("funder_id")
    for funder in corpus.table("funders"):
        works = corpus.scored(outputs[funder.funder_id])
        scores = [work.z for work in works]
        top_share = _mean(work.percentile > 0.9 for work in works)
        counts = len(outputs[funder.funder_id]), len(works)
        yield funder.funder_id, funder.funder_name, *counts, _mean(scores), median(
            scores or [None]
        ), top_share


def funded_versus_unfunded(corpus):
    def get_stratum(work):
        return corpus.journals.get(work.id), work.day.year

    def score_pair(work, control):
        return (
            (round(work.z, 6) > round(control.z, 6))
            + (round(work.z, 6) >= round(control.z, 6))
        ) / 2

    outputs = corpus.outputs("funder_id")
    unfunded = corpus.scored(set(corpus.standings).difference(*outputs.values()))
    controls = group_by(
        (work for work in unfunded if work.id in corpus.journals), get_stratum
    )
    for funder in corpus.table("funders"):
        works = [
            work
            for work in corpus.scored(outputs[funder.funder_id])
            if get_stratum(work) in controls
        ]
        control_score = _mean(
            fmean(control.z for control in controls[get_stratum(work)])
            for work in works
        )
        win_share = _mean(
            fmean(score_pair(work, control) for control in controls[get_stratum(work)])
            for work in works
        )
        yield funder.funder_id, len(works), _mean(
            work.z for work in works
        ), control_score, win_share


def grant_impact(corpus):
    for grant_id, outputs in corpus.outputs("grant_id").items():
        works = corpus.scored(outputs)
        _, *top_work = min(
            ((work.place, work.id, work.z) for work in works), default=[None] * 3
        )
        yield grant_id, len(outputs), len(works), _mean(
            work.percentile for work in works
        ), *top_work


def journal_impact(corpus):
    journal_works = (
        work for work in corpus.standings.values() if work.id in corpus.journals
    )
    for key, works in group_by(
        journal_works, lambda work: (corpus.journals[work.id], work.day.year)
    ).items():
        scores = [work.z for work in works]
        yield *key, len(works), fmean(w.in_degree for w in works), fmean(scores), sum(
            round(z, 6) > 0 for z in scores
        )


def journal_rank(corpus):
    journal_edges = [tuple(map(corpus.journals.get, edge)) for edge in corpus.edges]
    journal_edges = [
        edge for edge in journal_edges if None not in edge and edge[0] != edge[1]
    ]
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in journal_edges) for endpoint in (0, 1)
    )
    return [
        (journal, score, in_degree[journal], out_degree[journal])
        for journal, score in brute_force.pagerank(journal_edges, 0.5).items()
    ]


def hubs_and_authorities(corpus):
    def propagate_scores(scores, edges):
        sums = dict.fromkeys(corpus.vertices, 0.0)
        for source, target in edges:
            sums[target] += scores[source]
        total = sum(sums.values())
        return {vertex: value / total for vertex, value in sums.items()}

    hubs = dict.fromkeys(corpus.vertices, 1.0)
    for _ in range(10):
        authorities = propagate_scores(hubs, corpus.edges)
        hubs = propagate_scores(authorities, [edge[::-1] for edge in corpus.edges])
    return [(vertex, authorities[vertex], hubs[vertex]) for vertex in corpus.vertices]


def damping_sweep(corpus):
    for percent in (30, 50, 85):
        scores = brute_force.pagerank(corpus.edges, percent / 100)
        yield from (
            (percent, vertex, score, score / corpus.scores[vertex])
            for vertex, score in scores.items()
        )


def sector_knowledge_base(corpus):
    outputs = corpus.outputs("funder_id")
    for sector, portfolios in group_by(
        corpus.table("funders"), lambda f: f.sector, lambda f: outputs[f.funder_id]
    ).items():
        seeds = {
            vertex: 1.0
            for vertex in corpus.vertices
            if any(f"pub.{vertex}" in pub_ids for pub_ids in portfolios)
        }
        if seeds and sector is not None:
            scores = brute_force.pagerank(corpus.edges, 0.5, seeds)
            yield from (
                (sector, vertex, vertex in seeds, score)
                for vertex, score in scores.items()
            )


def recency_weighted_rank(corpus):
    ages = {
        vertex: max((date(2025, 1, 1) - min(corpus.floors[vertex])).days, 0)
        for vertex in corpus.vertices
    }
    return brute_force.pagerank(
        corpus.edges, 0.5, {vertex: 0.5 ** (age / 730) for vertex, age in ages.items()}
    ).items()


def influence_sources(corpus):
    for work_id, citers in group_by(
        corpus.edges, lambda edge: edge[1], lambda edge: edge[0]
    ).items():
        contribs = {
            citer: n * corpus.scores[citer] / corpus.out_degree[citer]
            for citer, n in Counter(citers).items()
        }
        total, max_contrib, score = (
            sum(contribs.values()),
            max(contribs.values()),
            corpus.scores[work_id],
        )
        top_citer = min(
            citer
            for citer, contrib in contribs.items()
            if math.isclose(contrib, max_contrib)
        )
        effective_citers = 1 / sum(
            (contrib / total) ** 2 for contrib in contribs.values()
        )
        yield work_id, score, 0.5 * total / score, top_citer, max_contrib / total, effective_citers


def influence_beyond_citations(corpus):
    for row, degree_row in zip(
        compute_rolling_z_scores(corpus.ranked()),
        compute_rolling_z_scores(corpus.ranked(), "in_degree"),
    ):
        if None not in (row.z, degree_row.z) and round(row.z - degree_row.z, 6) > 1:
            yield row.id, row.day, row.in_degree, row.z, degree_row.z, row.z - degree_row.z


def log_score_histogram(corpus):
    return _with_shares(
        Counter(
            (row.day.year, round(10 * math.log10(row.scaled)))
            for row in corpus.adjusted
        )
    )


def citation_drop_reasons(corpus):
    known_ids = {row.id for row in corpus.publications}

    def classify_citation(*ids):
        citing_dates, cited_dates = (
            [row.floor for row in corpus.records.get(raw_id, []) if row.floor]
            for raw_id in ids
        )
        checks = {
            "null_id": lambda: None in ids,
            "unknown_id": lambda: not known_ids.issuperset(ids),
            "other_type": lambda: not corpus.records.keys() >= set(ids),
            "no_date": lambda: not (citing_dates and cited_dates),
            "kept": lambda: min(cited_dates) < max(citing_dates),
            "self": lambda: ids[0] == ids[1],
            "same_date": lambda: min(cited_dates) == max(citing_dates),
        }
        return next(
            (name for name, predicate in checks.items() if predicate()), "forward"
        )

    return _with_shares(
        Counter(
            (row.shard, classify_citation(row.pub_id, row.cited_id))
            for row in corpus.citations
        )
    )


def score_coverage(corpus):
    series = compute_rolling_z_scores(corpus.ranked())
    rows_by_work = group_by(series, lambda row: f"pub.{row.id}")
    for raw_id, records in corpus.records.items():
        rows = rows_by_work.get(raw_id, [])
        checks = {
            "no_date": not any(map(impute_date, records)),
            "no_edges": not rows,
            "scored": any(row.z is not None for row in rows),
            "too_old": any(row.position < row.width // 2 for row in rows),
            "too_new": any(
                row.position + (row.width - 1) // 2 >= len(series) for row in rows
            ),
        }
        yield raw_id, next(
            (name for name, applies in checks.items() if applies), "flat_frame"
        )


def date_precision_by_year(corpus):
    def get_max_daily_count(days):
        return max(Counter(filter(None, days)).values(), default=0)

    for year, rows in group_by(
        corpus.articles, lambda row: row.floor and row.floor.year
    ).items():
        precision_counts = Counter(
            impute_date(row) and row.publication_date.count("-") for row in rows
        )
        max_daily_counts = get_max_daily_count(
            row.floor for row in rows
        ), get_max_daily_count(map(impute_date, rows))
        yield year, len(rows), *(
            precision_counts[num_hyphens] for num_hyphens in (None, 0, 1, 2)
        ), *max_daily_counts


def conflicting_records(corpus):
    citing_counts = Counter(row.pub_id for row in corpus.citations)
    cited_counts = Counter(row.cited_id for row in corpus.citations)
    for raw_id, rows in corpus.records.items():
        dates = sorted(row.floor for row in rows if row.floor) or [None]
        if len(rows) > 1:
            yield raw_id, len(rows), dates[0], dates[-1], dates[0] != dates[
                -1
            ], citing_counts[raw_id], cited_counts[raw_id]


def unresolved_references(corpus):
    known_ids = {row.id for row in corpus.publications}
    backfile_ids = {row.id for row in corpus.table("publications_backfile")}
    for cited_id, citers in group_by(
        corpus.citations, lambda row: row.cited_id, lambda row: row.pub_id
    ).items():
        if cited_id is not None and cited_id not in known_ids:
            normalised_id = "pub." + cited_id.strip(" ").lower().removeprefix("pub.")
            fixes = [("backfile", cited_id)] * (cited_id in backfile_ids) + [
                ("respell", normalised_id)
            ] * (normalised_id in known_ids)
            yield cited_id, len(citers), len(set(citers) - {None}), *next(
                iter(fixes), ("none", None)
            )


def window_sizes(corpus):
    days = sorted(row.day for row in corpus.ranked())
    for name, formatter in PERIOD_FORMATTERS.items():
        period_counts = Counter(map(formatter, days))
        ((peak_period, width),) = period_counts.most_common(1)
        yield name, len(days), len(period_counts), width, peak_period, days[
            width // 2
        ], days[-1 - (width - 1) // 2]


def citation_lag_profile(corpus):
    for year, links in group_by(corpus.links, lambda link: link[1].floor.year).items():
        ids_by_lag = group_by(
            links,
            lambda link: link[0].floor.year - link[1].floor.year,
            lambda link: parse_numeric_id(link[1]),
        )
        for lag, cited_ids in ids_by_lag.items():
            cumulative_count = sum(
                len(ids) for other_lag, ids in ids_by_lag.items() if other_lag <= lag
            )
            yield year, lag, len(cited_ids), len(
                set(cited_ids)
            ), cumulative_count / len(links)


def early_citations(corpus):
    lags_by_work = group_by(
        corpus.links,
        lambda link: parse_numeric_id(link[1]),
        lambda link: (link[0].floor - link[1].floor).days,
    )
    for work_id, lags in lags_by_work.items():
        yield work_id, len(lags), sum(lag <= 730 for lag in lags), sum(
            lag <= 1826 for lag in lags
        ), min(lags)


def citation_degrees(corpus):
    predecessors = brute_force.get_predecessors(corpus.edges)
    successors = brute_force.get_successors(corpus.edges)
    return [
        (
            n,
            corpus.in_degree[n],
            corpus.out_degree[n],
            len(predecessors[n]),
            len(successors[n]),
        )
        for n in corpus.vertices
    ]


def impact_by_field(corpus):
    field_work_pairs = {
        (field, parse_numeric_id(row))
        for row in corpus.articles
        for field in row.research_fields or []
    }
    for field in {field for field, _ in field_work_pairs} - {None}:
        rows = normalised(
            [row for row in corpus.ranked() if (field, row.id) in field_work_pairs]
        )
        yield from (
            (field, row.id, row.day, row.influence_score, row.width, row.z, row.scaled)
            for row in rows
        )


def imputation_sensitivity(corpus):
    runs = [
        group_by(normalised(corpus.ranked(seed)), lambda row: row.id, lambda row: row.z)
        for seed in range(1, 6)
    ]
    for work_id in set().union(*runs):
        scores = [max(run[work_id]) for run in runs if work_id in run]
        yield work_id, len(scores), fmean(scores), min(scores), max(scores)


def shard_type_drift(corpus):
    shared_types = {
        "journal_id": "bigint",
        "research_fields": "array<string>",
        "shard": "int",
        "indexed_at": "timestamp",
    }
    drifted_types = {
        "publication_date": ("string", "bigint"),
        "issue_info": (
            "struct<volume:int,issue:string>",
            "struct<volume:string,issue:string>",
        ),
        "author_count": ("int", "string"),
        "open_access": ("boolean", "string"),
    }
    for table_index, name in enumerate(("publications", "publications_backfile")):
        records = pq.read_table(f"{corpus.folder}/{name}.parquet").to_pylist()
        for shard, rows in group_by(records, lambda row: row["shard"]).items():
            for column in rows[0]:
                dtype = (
                    drifted_types[column][table_index]
                    if column in drifted_types
                    else shared_types.get(column, "string")
                )
                yield name, shard, column, dtype, column in drifted_types, len(
                    rows
                ), sum(row[column] is None for row in rows)


def cycle_culprits(corpus):
    full_corpus = ReferenceCorpus(corpus.folder, ("", "_supplement"))
    components = {
        vertex: tuple(component)
        for vertex, *component in brute_force.find_cycle_members(full_corpus.edges)
    }
    cited_by_record = group_by(
        full_corpus.links,
        lambda link: (parse_numeric_id(link[0]), link[0].floor, link[0].shard),
        lambda link: parse_numeric_id(link[1]),
    )
    for record in {
        (parse_numeric_id(row), row.floor, row.shard)
        for row in full_corpus.articles
        if row.floor
    }:
        component, dates = components.get(record[0]), full_corpus.floors[record[0]]
        if component and len(set(dates)) > 1:
            cited_in_component = {
                work_id
                for work_id in cited_by_record.get(record, [])
                if components.get(work_id) == component
            }
            yield *record, min(dates), *component, sum(
                min(full_corpus.floors[work_id]) >= min(dates)
                for work_id in cited_in_component
            )


def citation_main_path(corpus):
    full_corpus = ReferenceCorpus(corpus.folder, ("", "_supplement"))
    return main_path(
        {
            (a, b)
            for a, b in full_corpus.edges
            if min(full_corpus.floors[b]) < min(full_corpus.floors[a])
        }
    )


def main_path(edges: set[tuple[int, int]]) -> list[tuple]:
    """Compute search path counts as exact integers, then greedily follow the highest-weight edges."""
    adjacency = brute_force.get_predecessors(edges), brute_force.get_successors(edges)

    @cache
    def count_paths(direction: int, vertex: int) -> int:
        return (
            sum(
                count_paths(direction, neighbour)
                for neighbour in adjacency[direction][vertex]
            )
            or 1
        )

    weights = {
        (source, target): math.log10(count_paths(0, source) * count_paths(1, target))
        for source, target in edges
    }
    ranked_edges = sorted(edges, key=lambda edge: (-round(weights[edge], 6), edge))
    path = ranked_edges[:1]
    while path and (
        out_edges := [edge for edge in ranked_edges if edge[0] == path[0][1]]
    ):
        path.insert(0, out_edges[0])
    while path and (
        in_edges := [edge for edge in ranked_edges if edge[1] == path[-1][0]]
    ):
        path.append(in_edges[0])
    return [
        (*edge, weights[edge], path.index(edge) + 1 if edge in path else None)
        for edge in edges
    ]
