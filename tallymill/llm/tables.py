"""Schemas and readers for the standard training-data tables, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.catalog import table_path
from tallymill.sources.parquet import repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read all columns of table ``name``; raise ``ValueError`` if a column required by ``SCHEMAS`` is missing."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if missing := {column.split()[0] for column in SCHEMAS[name].split(",")} - set(
        df.columns
    ):
        raise ValueError(f"The table {name} lacks the columns {sorted(missing)}")
    return df


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``documents``, partitioned across all cores because processing text costs far more than scanning it."""
    return repartition_small_scan(read_table(spark, tables_dir, "documents"))
