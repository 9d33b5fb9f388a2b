"""Predefined queries over a directory of the standard tables.

Every query is a function of ``(spark, tables)``, where ``tables`` is the directory described in
``tallymill.sources.catalog``. Queries that write output use a new scratch directory and return the data
read back from it. The ``*_SQL`` constants are equivalent DuckDB queries; the tests validate each query
against its reference SQL.
"""
