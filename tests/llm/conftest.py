"""Shared fixtures for the text operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from citegraph.operators.joins import SALT_BUCKET_SETTING
from tests.llm import texts


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return texts.with_conflicting_columns(
        texts.make_documents_df(spark, texts.make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return texts.make_documents_df(spark, [])


@pytest.fixture(scope="session")
def narrow_lanes(spark: SparkSession) -> SparkSession:
    """Return a session that salts any key with more than a few rows."""
    session = spark.newSession()
    session.conf.set(SALT_BUCKET_SETTING, 7)
    return session
