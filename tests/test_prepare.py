"""Tests for cleaning ids, dates and citations."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from citegraph import ExtractColumns, before_cutoff, prepare
from citegraph.errors import IdCollisionError, MissingColumnError
from citegraph.functions.dates import impute_date, floor_date
from citegraph.functions.ids import (
    parse_canonical_id,
    is_well_formed,
    normalize_id,
    try_parse_numeric_id,
)
from citegraph.operators.repeats import deduplicate, require_unique_numeric_ids
from tests import worked_example as example
from tests.comparison import assert_rows
from tests.sessions import table


def test_keeps_only_valid_citations(spark):
    assert_rows(
        prepare(example.publications(spark), example.citations(spark)).edges,
        example.EDGES,
    )


def test_articles_get_imputed_and_floor_dates(spark):
    expected = [
        (pub_id, imputed_date, min_date)
        for pub_id, _, _, min_date, imputed_date in example.RECORDS
        if imputed_date
    ]
    assert_rows(
        prepare(example.publications(spark), example.citations(spark)).publications,
        expected,
    )


def test_cutoff_is_exclusive(spark):
    prepared = prepare(
        example.publications(spark), example.citations(spark), cutoff="2019-01-10"
    )
    assert_rows(prepared.edges, [edge for edge in example.EDGES if edge[0] <= 4])


def test_cutoff_ignores_imputed_date(spark):
    prepared = prepare(
        example.publications(spark), example.citations(spark), cutoff=date(2020, 2, 1)
    )
    assert_rows(
        prepared.publications.where("id = 11"),
        [(11, date(2020, 7, 19), date(2020, 1, 1))],
    )


@pytest.mark.parametrize(
    "cutoff", ["2020", "2020-1-1", "20200101", "2020-02-30", "2020-01-01' OR true"]
)
def test_cutoff_must_be_a_full_date(spark, cutoff):
    with pytest.raises(ValueError):
        prepare(example.publications(spark), example.citations(spark), cutoff=cutoff)


def test_seed_changes_imputed_dates_but_not_edges(spark):
    baseline, reseeded = (
        prepare(example.publications(spark), example.citations(spark), seed=seed)
        for seed in (42, 1)
    )
    assert {
        row.id
        for row in reseeded.publications.subtract(baseline.publications).collect()
    } == {11, 12, 16}
    assert_rows(reseeded.edges, example.EDGES)


def test_supports_arbitrary_column_names(spark):
    columns = ExtractColumns(
        "work.id", "issued on", "select", "from`work", "references"
    )
    publications = example.publications(spark).toDF(
        columns.id, columns.date, columns.type
    )
    citations = example.citations(spark).toDF(columns.citing, columns.cited)
    assert_rows(prepare(publications, citations, columns=columns).edges, example.EDGES)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="cited_id"):
        prepare(example.publications(spark), example.citations(spark).drop("cited_id"))


@pytest.mark.parametrize("part", ["edges", "publications"])
def test_non_numeric_id_raises_when_it_passes_filters(spark, part):
    publications = example.publications(spark, ("pub.tmp1", "2021", "article"))
    prepared = prepare(publications, example.citations(spark, ("pub.tmp1", "pub.1")))
    with pytest.raises(SparkRuntimeException, match="not numeric: pub.tmp1"):
        getattr(prepared, part).collect()


def test_non_numeric_id_does_not_raise_when_filtered_out(spark):
    publications = example.publications(
        spark, ("pub.tmp1", "2001-01-01T00:00", "article")
    )
    prepared = prepare(publications, example.citations(spark, ("pub.tmp1", "pub.1")))
    joined_df = prepared.edges.join(
        prepared.publications, prepared.edges.source == prepared.publications.id
    )
    assert joined_df.count() == len(example.EDGES)


def test_date_parsing_edge_cases(spark):
    # Synthetic edge cases: date string, floor date, imputed date.
    cases = [
        ("", None, None),
        ("202", None, None),
        ("0000-01-01", None, None),
        ("2020\n", date(2020, 1, 1), None),
        ("2020-02-29\n", date(2020, 2, 29), None),
        (" 2020-02-29", None, None),
        ("2020/02/29", date(2020, 2, 29), None),
        ("2021-02-29", None, None),
        ("2020-13", None, None),
        ("20200", date(2020, 1, 1), None),
        ("２０２０", None, None),
        ("1500-10-10", date(1500, 10, 10), date(1500, 10, 10)),
    ]
    raw_dates_df = table(
        spark, "id string, text string", [("pub.1", raw_date) for raw_date, *_ in cases]
    )
    assert_rows(
        raw_dates_df.select("text", floor_date("text"), impute_date("text", "id")),
        cases,
    )


def test_id_parsing_edge_cases(spark):
    # Synthetic edge cases: raw id, numeric id, numeric id if canonical, well-formed flag, normalised id.
    cases = [
        ("pub.12", 12, 12, True, "pub.12"),
        ("pub.012", 12, None, True, "pub.012"),
        ("12", 12, None, False, "pub.12"),
        (" PUB.12 ", None, None, False, "pub.12"),
        ("pub.12\n", None, None, False, "pub.12\n"),
        ("pub.pub.12", None, None, False, "pub.pub.12"),
        (
            "pub.9223372036854775807",
            2**63 - 1,
            2**63 - 1,
            False,
            "pub.9223372036854775807",
        ),
        ("pub.9223372036854775808", None, None, False, "pub.9223372036854775808"),
        ("", None, None, False, "pub."),
        (None, None, None, False, None),
    ]
    raw_ids_df = table(spark, "id string", [case[:1] for case in cases])
    assert_rows(
        raw_ids_df.select(
            "id",
            try_parse_numeric_id("id"),
            parse_canonical_id("id"),
            is_well_formed("id"),
            normalize_id("id"),
        ),
        cases,
    )


def test_deduplicate_counts_dropped_rows(spark):
    publications = example.publications(
        spark, ("pub.1", None, "article"), ("pub.1", "2019", None)
    )
    deduplicated = deduplicate(
        publications.selectExpr("*", "NULL::timestamp_ntz AS indexed_at"),
        example.citations(spark),
    )
    assert (deduplicated.dropped_publications, deduplicated.dropped_citations) == (2, 1)
    assert (
        deduplicated.publications.where("id = 'pub.1'").first().publication_date
        == "2019"
    )


def test_rejects_numeric_id_collisions(spark):
    require_unique_numeric_ids(
        example.publications(spark, ("pub.0077", "2020", "article"))
    )
    with pytest.raises(IdCollisionError, match="pub.007"):
        require_unique_numeric_ids(
            example.publications(spark, ("pub.007", "2020", "article"))
        )


def test_before_cutoff_prefers_floor_date(spark):
    rows = [
        (1, date(2015, 6, 30), None),
        (2, date(2015, 7, 1), date(2015, 1, 1)),
        (3, None, date(2015, 7, 1)),
    ]
    df = table(spark, "id int, `issued on` date, _min_date date", rows)
    assert_rows(before_cutoff(df, "2015-07-01", "issued on").select("id"), [(2,)])
    assert_rows(
        before_cutoff(df.drop("_min_date"), "2015-07-01", "issued on").select("id"),
        [(1,)],
    )
    with pytest.raises(ValueError):
        before_cutoff(df, "2015-02-30")
