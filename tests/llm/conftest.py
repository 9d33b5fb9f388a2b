import inspect
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tallymill.cli import Query
from tallymill.llm import queries
from tests.running import run_queries


@pytest.fixture(scope="session")
def sample_runs(spark, sample_tables) -> dict:
    """Run all training-data queries against the sample tables."""
    functions = (func for _, func in inspect.getmembers(queries, inspect.isfunction))
    module_functions = (
        func for func in functions if func.__module__ == queries.__name__
    )
    return run_queries(
        spark,
        sample_tables,
        [
            func
            for func in module_functions
            if "tables" in inspect.signature(func).parameters
        ],
    )


@pytest.fixture
def answer(spark, sample_runs) -> Callable[[Query], DataFrame]:
    """Return a function that looks up a query's result on the sample tables."""
    return lambda query: spark.createDataFrame(sample_runs[query].result().rows)
