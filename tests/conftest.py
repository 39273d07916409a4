"""Fixtures shared by all tests."""

import pytest

from starmart import Erp, Warehouse
from tests.odd_erp import make_edge_case_tables
from tests.support import MASTER_DATA, local_session, collect_sorted_rows, write_erp


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def strict_warehouse(spark):
    return Warehouse.scratch(spark, strict=True)


@pytest.fixture(scope="session")
def source_of(tmp_path_factory):
    """Factory that writes the default ERP master data, overridden by the given tables, and returns the folder."""
    return lambda **tables: write_erp(
        tmp_path_factory.mktemp("erp"), **(MASTER_DATA | tables)
    )


@pytest.fixture(scope="session")
def erp_of(spark, source_of):
    """Like ``source_of``, but returns an ``Erp`` for the folder."""
    return lambda **tables: Erp.from_folder(spark, source_of(**tables))


@pytest.fixture(scope="session")
def report(spark, source_of):
    """Helper that runs a job on the given tables, selects the given SQL expressions and returns the sorted rows."""
    return lambda job, columns, **tables: collect_sorted_rows(
        job(spark, source_of(**tables)).selectExpr(*columns)
    )


@pytest.fixture(scope="session")
def odd_source(source_of):
    return source_of(**make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_erp(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Helper that overrides Spark session settings and restores them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
