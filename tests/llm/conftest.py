"""Fixtures for the corpus operators."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])
