"""Forecasting each article's citation count over the next few years."""

from __future__ import annotations

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs
from citegraph.functions.dates import parse_day
from citegraph.models.outcome import Predictions, reported
from citegraph.runtime.checkpoints import materialise

# Age adds no signal beyond this many years; the cap also limits the effect of placeholder dates.
MAX_AGE = 15

REGULARISATION = 1e-4

_FEATURES = {
    "log_last_year": "log1p(last_year)",
    "log_last_period": "log1p(last_period)",
    "log_last_two_periods": "log1p(last_two_periods)",
    "log_past": "log1p(past_citations)",
    "log_age": "log1p(age)",
    "log_age_squared": "pow(log1p(age), 2)",
    "newness": "exp(-age)",
    "recent_by_age": "log1p(last_period) * log1p(age)",
    "recent_if_new": "log1p(last_period) * exp(-age)",
    "first_few_last_year": "log1p(least(last_year, 2))",
    "first_few_last_period": "log1p(least(last_period, 3))",
    "first_few_past": "log1p(least(past_citations, 6))",
}


def forecast_citations(
    dated_edges: DataFrame, cutoff: str | datetime.date, years: int = 3
) -> Predictions:
    """Predict citation counts over the ``years`` starting at ``cutoff``, for every vertex with an earlier edge.

    The model is trained on the preceding period, so no data from the cutoff onwards leaks into it. The output
    has ``past_citations``, ``actual_citations`` and ``predicted_citations``. The mean squared error of
    log(1 + count) is reported alongside two baselines: the best constant and the last period's count.
    """
    histories = materialise(
        _build_citation_histories(dated_edges, parse_day(cutoff), years),
        lessons="count_if(is_training AND actual_citations > 0)",
    )
    features = histories.frame.select(
        "*", *aliased_exprs(**_FEATURES, label="log1p(actual_citations)")
    )
    test_df = features.where("NOT is_training")
    if histories.totals["lessons"]:
        assemble = VectorAssembler(
            inputCols=list(_FEATURES), outputCol="features"
        ).transform
        model = GeneralizedLinearRegression(regParam=REGULARISATION).fit(
            assemble(features.where("is_training"))
        )
        predictions = model.transform(assemble(test_df))
    else:
        predictions = test_df.selectExpr("*", "log_last_period AS prediction")

    forecasts = materialise(
        predictions.selectExpr(
            "id",
            "past_citations",
            "actual_citations",
            "label",
            "log_last_period",
            "greatest(prediction, 0) AS prediction",
        ),
        error="avg(pow(prediction - label, 2))",
        best_constant_error="var_pop(label)",
        last_period_error="avg(pow(log_last_period - label, 2))",
    )
    result_df = forecasts.frame.selectExpr(
        "id",
        "past_citations",
        "actual_citations",
        "expm1(prediction) AS predicted_citations",
    )
    return reported("citation forecast", result_df, forecasts.totals)


def _build_citation_histories(
    dated_edges: DataFrame, cutoff: datetime.date, years: int
) -> DataFrame:
    """Count each vertex's citations around two forecast origins: the cutoff, and one period earlier for training."""
    months = 12 * years

    def origin_expr(shift: int = 0) -> str:
        train_date, test_date = (
            f"add_months(DATE '{cutoff}', {offset:d})"
            for offset in (shift - months, shift)
        )
        return f"IF(is_training, {train_date}, {test_date})"

    def count_citations_between(start_month: int, end_month: int) -> str:
        return f"count_if(is_cited AND day >= {origin_expr(start_month)} AND day < {origin_expr(end_month)})"

    endpoints = dated_edges.selectExpr(
        "source_date AS day",
        "stack(2, source, source_date, false, target, target_date, true) AS (id, published, is_cited)",
    )
    endpoints = endpoints.selectExpr(
        "*", "explode(array(true, false)) AS is_training"
    ).where(f"day < {origin_expr(months)}")
    counts = endpoints.groupBy("is_training", "id").agg(
        *aliased_exprs(
            age=f"max(datediff({origin_expr()}, published)) FILTER (WHERE day < {origin_expr()}) / 365.25D",
            past_citations=f"count_if(is_cited AND day < {origin_expr()})",
            last_year=count_citations_between(-12, 0),
            last_period=count_citations_between(-months, 0),
            last_two_periods=count_citations_between(-2 * months, 0),
            actual_citations=count_citations_between(0, months),
        )
    )
    return counts.where("age IS NOT NULL").selectExpr(
        "* EXCEPT (age)", f"least(age, {MAX_AGE}) AS age"
    )
