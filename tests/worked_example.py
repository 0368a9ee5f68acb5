"""A synthetic dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tests.sessions import table

# Numeric ID, raw date string and publication type, followed by the expected floor date and imputed date.
RECORDS = [
    (1, "2018-01-10", "article", date(2018, 1, 10), date(2018, 1, 10)),
    (2, "2018-02-15", "article", date(2018, 2, 15), date(2018, 2, 15)),
    (3, "2018-03-20", "article", date(2018, 3, 20), date(2018, 3, 20)),
    (4, "2018-05-05", "article", date(2018, 5, 5), date(2018, 5, 5)),
    (5, "2019-01-10", "article", date(2019, 1, 10), date(2019, 1, 10)),
    (6, "2019-01-10", "article", date(2019, 1, 10), date(2019, 1, 10)),
    (7, "2019-08-30", "article", date(2019, 8, 30), date(2019, 8, 30)),
    (8, "2019-09-01", "chapter", None, None),
    (9, None, "article", None, None),
    (10, "unknown", "article", None, None),
    (11, "2020", "article", date(2020, 1, 1), date(2020, 7, 19)),
    (12, "2020-01", "article", date(2020, 1, 1), date(2020, 1, 19)),
    (13, "2020-02-30", "article", None, None),
    (14, "2020-03-05T00:00:00", "article", date(2020, 3, 5), None),
    (15, "2020-06-01", None, None, None),
    (16, "2020-3", "article", date(2020, 1, 1), date(2020, 3, 1)),
    (17, "2020-3-5", "article", None, date(2020, 3, 5)),
]

EDGES = [
    (2, 1),
    (3, 1),
    (3, 2),
    (4, 1),
    (4, 3),
    (4, 3),
    (5, 3),
    (5, 4),
    (6, 4),
    (7, 5),
    (7, 6),
]
INVALID_CITATIONS = [
    (1, 7),
    (6, 5),
    (4, 4),
    (12, 11),
    (8, 1),
    (15, 1),
    (7, 9),
    (10, 1),
    (17, 1),
    (7, 99),
    (7, None),
]

# ID, influence score (exact solution), citation count and reference count.
SCORES = [
    (1, 491 / 2197, 3, 0),
    (2, 286 / 2197, 1, 1),
    (3, 376 / 2197, 3, 2),
    (4, 372 / 2197, 2, 3),
    (5, 240 / 2197, 1, 2),
    (6, 240 / 2197, 1, 1),
    (7, 192 / 2197, 0, 2),
]

# ID, z-score and scaled score over a one-quarter peer window (three rows).
QUARTER_SCORES = [
    (2, -0.956980474, 1e-13),
    (3, 0.616237788, 1.0),
    (4, 0.551314574, 0.958732227),
    (5, -0.577350269, 0.241308034),
    (6, 0.577350269, 0.975281549),
]


def publications(spark: SparkSession, *extra_rows: tuple) -> DataFrame:
    rows = [
        (f"pub.{pub_id}", raw_date, pub_type)
        for pub_id, raw_date, pub_type, *_ in RECORDS
    ]
    return table(
        spark,
        "id string, publication_date string, publication_type string",
        [*rows, *extra_rows],
    )


def citations(spark: SparkSession, *extra_rows: tuple) -> DataFrame:
    rows = [
        (f"pub.{citing}", cited and f"pub.{cited}")
        for citing, cited in EDGES + INVALID_CITATIONS
    ]
    return table(spark, "pub_id string, cited_id string", [*rows, *extra_rows])
