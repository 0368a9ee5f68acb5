"""Compare rolling statistics and z-scores with exact reference values."""

import random
from datetime import date, timedelta

import pytest

from citegraph import Peers, normalise
from citegraph.errors import MissingColumnError
from citegraph.operators.normalise import scaled_to_unit, compute_z_scores_all_ages
from citegraph.operators.rolling import with_rolling_moments
from tests import brute_force
from tests import worked_example as example
from tests.comparison import assert_rows
from tests.sessions import table

SERIES_SCHEMA = "id bigint, publication_date date, value double"


def make_example_scores_df(spark):
    dates_by_id = {pub_id: imputed_date for pub_id, *_, imputed_date in example.RECORDS}
    return table(
        spark,
        SERIES_SCHEMA,
        [(pub_id, dates_by_id[pub_id], score) for pub_id, score, *_ in example.SCORES],
    )


def make_edge_case_values() -> list[float | None]:
    """Return tiny values with extreme outliers, a constant run with rounding noise, and null/NaN/-inf near the end."""
    rng = random.Random(5)
    values = [1e-8 + rng.random() * 1e-11 for _ in range(420)]
    values[7], values[130] = 1e-2, -1e90
    values[200:260] = [0.3, 0.1 + 0.2] * 30
    return [*values, None, 1.0, 2.0, 4.0, float("nan"), 1.0, 1.0, float("-inf"), 3.0]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_rolling_moments_across_window_sizes(request, session):
    values = make_edge_case_values()
    window_sizes = [1, 2, 3, 8, 39, 40, 41, 81, 121, 420, len(values), 1000]
    rows = [
        (size, position, value)
        for size in window_sizes
        for position, value in enumerate(values)
    ]
    series_df = table(
        request.getfixturevalue(session),
        "width bigint, position bigint, value double",
        rows,
    )
    moments_df = with_rolling_moments(
        series_df.withColumn("window_size", series_df.width),
        {"x": "value"},
        widest=1000,
        by=["width"],
    )
    expected = [
        (size, position, *brute_force.compute_window_stats(values, position, size))
        for size, position, _ in rows
    ]
    assert_rows(
        moments_df.selectExpr(
            "width",
            "position",
            "x_mean AS rescaled_mean_pr",
            "x_std AS rescaled_std_pr",
        ),
        expected,
    )


def test_odd_sized_window_matches_worked_example(spark):
    normalised = normalise(make_example_scores_df(spark), "value")
    assert normalised.window_size == 3
    assert_rows(
        normalised.rows.select("id", "rescaled_pr", "nn_rescaled_pr"),
        example.QUARTER_SCORES,
    )


def test_even_sized_window_has_extra_preceding_row(spark):
    normalised = normalise(make_example_scores_df(spark), "value", Peers("year"))
    expected = [
        (3, "2018", -0.062407569),
        (4, "2018", 0.800889828),
        (5, "2019", -0.865832547),
        (6, "2019", -0.271380350),
    ]
    assert normalised.window_size == 4
    assert_rows(normalised.rows.select("id", "year", "rescaled_pr"), expected)


def test_zero_variance_window_produces_no_score(spark):
    result_df = normalise(make_example_scores_df(spark), "value", Peers("month")).rows
    assert_rows(
        result_df.select("id", "rescaled_pr"),
        [(n, 0.5**0.5 * (1 if n == 3 else -1)) for n in (2, 3, 4, 5, 7)],
    )


def test_normalise_is_invariant_to_units_column_names_and_partitioning(spark):
    transformed_df = (
        make_example_scores_df(spark)
        .repartition(5)
        .selectExpr("id", "publication_date AS `issued on`", "7e6 * value - 3 AS `a.b`")
    )
    result_df = normalise(transformed_df, "a.b", Peers(date="issued on")).rows
    assert_rows(
        result_df.select("id", "rescaled_pr", "nn_rescaled_pr"), example.QUARTER_SCORES
    )


def test_preserves_input_columns_that_collide_with_internal_names(spark):
    input_df = make_example_scores_df(spark).selectExpr(
        "*", "'x' AS position", "'y' AS peer", "'z' AS group_rows"
    )
    result_df = normalise(input_df, "value").rows
    expected = [
        (pub_id, "x", "y", "z", score) for pub_id, score, _ in example.QUARTER_SCORES
    ]
    assert_rows(
        result_df.select("id", "position", "peer", "group_rows", "rescaled_pr"),
        expected,
    )


def test_scaled_score_is_strictly_positive(spark):
    scaled_df = scaled_to_unit(
        table(spark, "kind string, z double", [("a", -2.0), ("a", 6.0), ("b", 3.0)]),
        "z",
        "scaled",
        ["kind"],
    )
    assert sorted(row.scaled for row in scaled_df.collect()) == [
        1e-13,
        1e-13,
        1 + 1e-13,
    ]


def test_boundary_rows_use_nearest_full_window(spark):
    dates = [date(2020, 1, 1) + timedelta(days=31 * i) for i in range(5)]
    result_df = compute_z_scores_all_ages(
        table(spark, SERIES_SCHEMA, zip(range(5), dates, [1.0, 2.0, 3.0, 3.0, 3.0])),
        "value",
    )
    expected = [
        (0, -1.0, True),
        (1, 0.0, False),
        (2, 3**-0.5, False),
        (3, None, False),
        (4, None, True),
    ]
    assert_rows(result_df.select("id", "rescaled_pr", "provisional"), expected)


def test_rejects_unknown_period_or_missing_period_column(spark):
    with pytest.raises(ValueError, match="period must be one of"):
        Peers("week")
    with pytest.raises(MissingColumnError, match="minimum_valid"):
        normalise(make_example_scores_df(spark), "value", Peers("minimum_valid"))
