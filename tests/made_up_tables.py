"""Small synthetic versions of all input tables for tests, with nulls, duplicates and malformed values."""

from __future__ import annotations

import datetime
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")

_PUBLICATION_SCHEMA = {
    "id": TEXT,
    "publication_date": TEXT,
    "publication_type": TEXT,
    "title": TEXT,
    "journal_id": LONG,
    "research_fields": pa.list_(TEXT),
    "issue_info": pa.struct({"volume": INT, "issue": TEXT}),
    "author_count": INT,
    "open_access": pa.bool_(),
    "shard": INT,
    "indexed_at": TIME,
}
_LEGACY_COLUMN_TYPES = {
    "publication_date": LONG,
    "issue_info": pa.struct({"volume": TEXT, "issue": TEXT}),
    "author_count": TEXT,
    "open_access": TEXT,
}
_SUPPLEMENT_COLUMNS = (
    "id",
    "publication_date",
    "publication_type",
    "shard",
    "indexed_at",
)
_CITATION_SCHEMA = {"pub_id": TEXT, "cited_id": TEXT, "shard": INT, "indexed_at": TIME}
SCHEMAS = {
    "publications": _PUBLICATION_SCHEMA,
    "publications_backfile": _PUBLICATION_SCHEMA | _LEGACY_COLUMN_TYPES,
    "publications_supplement": {
        name: _PUBLICATION_SCHEMA[name] for name in _SUPPLEMENT_COLUMNS
    },
    "citations": _CITATION_SCHEMA,
    "citations_supplement": _CITATION_SCHEMA,
    "publication_updates": {
        "update_id": LONG,
        "id": TEXT,
        "change_kind": TEXT,
        "publication_date": TEXT,
        "publication_type": TEXT,
        "changed_at": TIME,
        "received_at": TIME,
    },
    "graph_edges": {"source_id": LONG, "target_id": LONG, "graph_name": TEXT},
    "teleport_weights": {"id": LONG, "weight": DOUBLE, "graph_name": TEXT},
    "attention_scores": {
        "id": LONG,
        "publication_date": pa.date32(),
        "out_degree": LONG,
        "attention": DOUBLE,
        "usage_share": DOUBLE,
        "minimum_valid": TEXT,
    },
    "grant_outputs": {"grant_id": LONG, "funder_id": LONG, "pub_id": TEXT},
    "expert_labels": {"pub_id": TEXT, "is_milestone": pa.bool_()},
    "funders": {"funder_id": LONG, "funder_name": TEXT, "sector": TEXT},
}

NUM_WORKS = 400
CLASSIC, LONG_LIST = "pub.1", f"pub.{NUM_WORKS}"
MALFORMED_DATES = [
    None,
    "",
    "unknown",
    "2020-02-30",
    "2011-3-5",
    "2011-3",
    "2012/04/05",
    "2013-04-05T10:00:00",
    " 2014",
    "2014\n",
]


def write(output_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate skewed data: one work gets a third of the citations, one cites nearly all, and many share one date."""
    rng = random.Random(7)
    publications = _generate_publications(rng)
    return {
        "publications": publications,
        "publications_backfile": _generate_backfile(rng),
        "citations": _generate_citations(rng),
        "publication_updates": _generate_updates(rng),
        "graph_edges": _generate_graph_edges(rng),
        "teleport_weights": _generate_teleport_weights(rng),
        "attention_scores": _generate_attention_scores(rng),
        "grant_outputs": [
            (
                rng.randrange(20),
                rng.choice([1, 1, 1, 2, 3, 4, 99, None]),
                _generate_id(rng),
            )
            for _ in range(400)
        ],
        "expert_labels": [
            (f"pub.{n}", rng.choice([True, False, False, None]))
            for n in [*range(1, NUM_WORKS + 9, 2), "008"]
        ],
        "funders": [
            (1, "A", "government"),
            (2, "B", "charity"),
            (3, "C", None),
            (4, "D", "charity"),
            (5, "E", "industry"),
        ],
        **_make_late_arriving_rows(),
    }


def _make_late_arriving_rows() -> dict[str, list[tuple]]:
    """Build a citation chain whose date conflicts create a self-loop and a cyclic component; one creates no cycle."""
    dates = [(1000 + n, f"{2000 + n}", 1000) for n in range(20)]
    dates += [
        (1003, "2009-06", 1001),
        (1003, "2009-06", 1000),
        (1003, None, 1000),
        (1005, "2005-02", 1001),
    ]
    dates += [(1012, "2012-07", 1000), (1015, "2030", 1001)]
    pairs = [(1000 + n, 1000 + n - offset) for n in range(20) for offset in (1, 3)]
    pairs += [
        (1003, 1008),
        (1003, 1009),
        (1003, 1011),
        (1012, 1012),
        (1004, 1),
        (NUM_WORKS, 1019),
    ]
    records = [
        (f"pub.{work_id}", raw_date, "article", shard, None)
        for work_id, raw_date, shard in dates + dates[-5:]
    ]
    citations = [
        (f"pub.{citing}", f"pub.{cited}", 1000, None) for citing, cited in pairs * 2
    ]
    return {
        "publications_supplement": records,
        "citations_supplement": [*citations, (None, None, 1000, None)],
    }


def _generate_id(rng: random.Random) -> str | None:
    work_id = rng.randrange(1, NUM_WORKS + 40)
    malformed_ids = [
        None,
        None,
        "",
        f" PUB.{work_id} ",
        f"{work_id}",
        f"pub.0{work_id}",
    ]
    return rng.choices([f"pub.{work_id}", *malformed_ids], [80, 1, 1, 1, 1, 1, 1])[0]


def _generate_timestamp(rng: random.Random) -> datetime.datetime | None:
    offset = datetime.timedelta(
        days=rng.randrange(700), microseconds=rng.choice([0, 120_000])
    )
    return None if rng.random() < 0.05 else datetime.datetime(2023, 1, 1) + offset


def _generate_date(rng: random.Random, work_id: int) -> str | None:
    iso_date = (
        datetime.date(2004, 1, 1) + datetime.timedelta(days=18 * work_id)
    ).isoformat()
    return rng.choices(
        [
            iso_date,
            iso_date[:7],
            iso_date[:4],
            "2016-05-01",
            rng.choice(MALFORMED_DATES),
        ],
        [10, 2, 2, 4, 2],
    )[0]


def _generate_publications(rng: random.Random) -> list[tuple]:
    def make_record(raw_id: str, date: str | None, pub_type: str | None) -> tuple:
        title = rng.choice([None, "Zebra", 'a "quoted"\nline', "Ångström 😀", "ﬁeld"])
        fields = rng.choice(
            [
                None,
                [],
                [None],
                ["a"],
                ["a"],
                ["b", "a"],
                ["b", None, "b"],
                ["c, d"],
                [None, "a"],
            ]
        )
        issue = rng.choice(
            [None, {"volume": None, "issue": None}, {"volume": 3, "issue": 'é"1'}]
        )
        journal_id = rng.choice([None, 1, 1, 2, 3, 4])
        author_count = rng.choice([None, 3])
        is_open = rng.choice([None, True, False])
        shard = rng.choice([0, 0, 0, 1, 3])
        return (
            raw_id,
            date,
            pub_type,
            title,
            journal_id,
            fields,
            issue,
            author_count,
            is_open,
            shard,
            _generate_timestamp(rng),
        )

    pub_types = ["article"] * 20 + ["proceeding"] * 4 + [None, "Article", "article "]
    rows = [
        make_record(
            f"pub.{work_id}", _generate_date(rng, work_id), rng.choice(pub_types)
        )
        for work_id in range(2, NUM_WORKS)
    ]
    rows += [make_record(*row[:3]) for row in rng.sample(rows, 12)] + rng.sample(
        rows, 12
    )
    # Give the oldest and newest works two dates each to duplicate edges without creating a cycle.
    rows += [make_record(CLASSIC, date, "article") for date in ("1900-01-01", "2001")]
    rows += [
        make_record(LONG_LIST, date, "article")
        for date in ("2024-12-30", "2025-02", None)
    ]
    return [*rows, make_record("pub.tmp5", "2010", None)]


def _generate_backfile(rng: random.Random) -> list[tuple]:
    return [
        (
            f"pub.{NUM_WORKS + offset}",
            rng.choice([None, 2005, 2010, 2019]),
            rng.choice(["article", "article", None]),
            None,
            rng.choice([None, 2]),
            rng.choice([None, [], ["a", None]]),
            rng.choice([None, {"volume": "12", "issue": None}]),
            rng.choice([None, "4", "many", " 4", "4\n", "1234567890"]),
            rng.choice([None, "Y", "N", "y"]),
            rng.choice([0, 2]),
            _generate_timestamp(rng),
        )
        for offset in range(1, 30)
    ]


def _generate_citations(rng: random.Random) -> list[tuple]:
    pairs = [(_generate_id(rng), _generate_id(rng)) for _ in range(1500)]
    pairs += [
        (f"pub.{work_id + rng.randrange(1, 190)}", f"pub.{work_id}")
        for work_id in range(2, 30)
        for _ in range(25)
    ]
    pairs += [(_generate_id(rng), CLASSIC) for _ in range(1200)] + [
        (LONG_LIST, f"pub.{work_id}") for work_id in range(NUM_WORKS)
    ]
    pairs = [
        (citing, cited)
        for citing, cited in pairs
        if citing != CLASSIC and cited != LONG_LIST
    ]
    rows = [
        (*pair, rng.choice([0, 0, 1, 3, 7]), _generate_timestamp(rng)) for pair in pairs
    ]
    return rows + rng.sample(rows, 60)


def _generate_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in range(150):
        work_id = rng.randrange(2, NUM_WORKS + 20, 5)
        change_kind = rng.choice(["upsert"] * 5 + ["delete", "delete", "UPSERT", None])
        changed_at = datetime.datetime(2025, 4, rng.randrange(1, 6))
        received_at = changed_at + datetime.timedelta(days=rng.randrange(30))
        rows.append(
            (
                update_id,
                f"pub.{work_id}",
                change_kind,
                _generate_date(rng, work_id),
                rng.choice(["article", None]),
                changed_at,
                received_at,
            )
        )
    return rows + rng.sample(rows, 10)


def _generate_graph_edges(rng: random.Random) -> list[tuple]:
    acyclic_edges = [
        (rng.randrange(target + 1, 61), target)
        for target in rng.choices(range(0, 60, 6), k=150)
    ]
    graphs = {
        "acyclic": acyclic_edges
        + [(99, target) for target in range(60)]
        + [(None, 1), (2, None)],
        "tangled": [(rng.randrange(-5, 70), rng.randrange(-5, 70)) for _ in range(130)],
        "Tangled": [(1, 1), (2, 1), (2, 1), (2**63 - 1, 2)],
        "pair": [(1, 2), (2, 1), (3, 1)],
        "no edges": [(None, None), (1, None)],
    }
    return [(*edge, name) for name, edges in graphs.items() for edge in edges]


def _generate_teleport_weights(rng: random.Random) -> list[tuple]:
    valid_rows = [
        (rng.randrange(120), rng.choice([None, 0.0, 0.5, 3.0]), name)
        for name in ("acyclic", "tangled")
        for _ in range(40)
    ]
    return [
        *valid_rows,
        (1, 1.0, "pair"),
        (77, float("nan"), "pair"),
        (77, 1.0, "Tangled"),
        (1, 1.0, "unknown"),
    ]


def _generate_attention_scores(rng: random.Random) -> list[tuple]:
    invalid_scores = {150: None, 151: float("nan"), 480: float("inf")}
    rows = []
    for work_id in range(900):
        base_date = datetime.date(2000, 1, 1) + datetime.timedelta(days=10 * work_id)
        attention = invalid_scores.get(
            work_id, 2.5 if 250 < work_id < 400 else rng.paretovariate(1.2)
        )
        usage_share = 0.01 if work_id == 7 else 1e-8 + rng.random() * 1e-11
        date = rng.choices([base_date, datetime.date(2020, 2, 2), None], [20, 2, 1])[0]
        rows.append(
            (
                work_id,
                date,
                rng.choice([None, 0, 1, 4, 9]),
                attention,
                usage_share,
                None if work_id < 80 else f"p{work_id // 50}",
            )
        )
    return rows
