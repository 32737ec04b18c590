from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tests.settings import configured, large_table_paths
from tillhouse.plans.books import Books
from tillhouse.runtime.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillhouse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with large_table_paths(spark):
        yield


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return shops.write_landing_tables(
        tmp_path_factory.mktemp("messy"), **shops.generate_messy_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_landing_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory) -> str:
    return shops.write_landing_tables(
        tmp_path_factory.mktemp("corner"), **shops.SAMPLE_SHOP_ROWS
    )


@pytest.fixture
def books_of(spark, tmp_path_factory) -> Callable[..., Books]:
    """Return a ``Books`` factory that takes rows per dataset; omitted datasets are empty."""
    return lambda **rows: Books.landed(
        spark, shops.write_landing_tables(tmp_path_factory.mktemp("shop"), **rows)
    )
