"""Running many ready-made queries at once; on small tables they spend most of their time waiting."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallymill.cli import Query

MAX_CONCURRENT_QUERIES = 6


class Finished(NamedTuple):
    """A query's rows, the physical plan of its last step, and those of all steps that it wrote to a table."""

    rows: pa.Table
    plan: str
    written_plans: list[str]

    def plan_faults(self) -> list[str]:
        """The cross joins, global windows and row-wise Python calls of any step."""
        global_window = (
            r"windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC) )"
        )
        pattern = (
            f"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|{global_window}"
        )
        return [
            fault
            for plan in (self.plan, *self.written_plans)
            for fault in re.findall(pattern, plan)
        ]


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def run_queries(
    spark: SparkSession, tables: str, queries: Iterable[Query]
) -> dict[Query, Future[Finished]]:
    """Run all ``queries`` to their end. A failure is raised when that query's result is asked for."""
    write = DataFrameWriter.parquet
    for_each_batch = DataStreamWriter.foreachBatch
    written = ContextVar("written")

    def recording_write(writer: DataFrameWriter, *arguments, **options) -> None:
        written.get().append(get_physical_plan(writer._df))
        write(writer, *arguments, **options)

    def in_the_querys_context(
        writer: DataStreamWriter, handle: Callable
    ) -> DataStreamWriter:
        return for_each_batch(writer, partial(copy_context().run, handle))

    def run(query: Query) -> Finished:
        written.set([])
        result = query(spark, tables)
        return Finished(result.toArrow(), get_physical_plan(result), written.get())

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        MAX_CONCURRENT_QUERIES
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", recording_write)
        patch.setattr(DataStreamWriter, "foreachBatch", in_the_querys_context)
        return {
            query: pool.submit(run, query)
            for query in sorted(queries, key=lambda query: query.__name__)
        }
