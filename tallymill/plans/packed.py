"""Queries on packed files of unsigned 32-bit integers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import packed as jobs
from tallymill.operators.packed import randomness, records, statistics
from tallymill.scratch import scratch_path
from tallymill.sources.catalog import read_table, table_path
from tallymill.sources.packed import read_chunks
from tallymill.sources.parquet import repartition_small_scan

_SPREAD_BITS = 4


def _chunks_path(tables: str) -> str:
    return table_path(tables, "packed_chunks")


def _read_valid_chunks(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.filter_valid_chunks(read_chunks(spark, _chunks_path(tables)))


def _read_repartitioned_valid_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Read valid chunks, repartitioned because exploding to one row per value is expensive even for a small table."""
    return jobs.filter_valid_chunks(
        repartition_small_scan(read_chunks(spark, _chunks_path(tables)))
    )


def packed_file_create(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """Write random files matching the total size of ``packed_chunks`` and return a 16-bucket value histogram."""
    size_bytes = records.total_bytes(read_chunks(spark, _chunks_path(tables)))
    output_path = scratch_path(spark, "random-values")
    total_bytes = jobs.create_random_files(spark, output_path, size_bytes, seed)
    all_buckets = spark.range(1 << _SPREAD_BITS, numPartitions=1).toDF("bucket")
    return all_buckets.join(
        statistics.compute_histogram(read_chunks(spark, output_path), _SPREAD_BITS),
        "bucket",
        "left",
    ).select(
        F.col("bucket").cast("int"),
        F.zeroifnull("num_values").alias("num_values"),
        F.lit(total_bytes).cast("bigint").alias("total_bytes"),
    )


def packed_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return every value in the valid files with its position within its file."""
    return records.unpack_with_file_positions(_read_valid_chunks(spark, tables))


PACKED_SCAN_SQL = """
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY chunk_no, place) - 1 AS position,
           CAST('0x' || digits AS BIGINT) AS value
    FROM (
        SELECT file_name, chunk_no, unnest(records) AS digits, generate_subscripts(records, 1) AS place
        FROM (SELECT *, regexp_extract_all(hex(payload), '.{8}') AS records FROM packed_chunks)
        WHERE file_name NOT IN (SELECT file_name FROM packed_chunks WHERE octet_length(payload) % 4 != 0)
    )
"""


def packed_file_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each file's exact count, sum, minimum and maximum, or flag it as damaged."""
    return jobs.compute_file_stats(spark, _chunks_path(tables))


PACKED_FILE_STATS_SQL = f"""
    WITH files AS (
        SELECT file_name, bool_and(octet_length(payload) % 4 = 0) AS sound, sum(octet_length(payload)) AS size_bytes
        FROM packed_chunks
        GROUP BY file_name
    )
    SELECT file_name, if(sound, 'ok', 'damaged') AS status, CAST(size_bytes AS BIGINT) AS size_bytes,
           CASE WHEN sound THEN count(value) END AS num_values,
           CASE WHEN sound THEN CAST(coalesce(sum(value), 0) AS DECIMAL(38, 0)) END AS total,
           min(value) AS min_value, max(value) AS max_value
    FROM files LEFT JOIN ({PACKED_SCAN_SQL}) USING (file_name)
    GROUP BY file_name, sound, size_bytes
"""


def packed_write(spark: SparkSession, tables: str) -> DataFrame:
    """Export trade IDs as packed files and return read-back statistics and the rejected ID count per symbol."""
    output_path = scratch_path(spark, "trade-ids")
    file_index = jobs.export_column(
        read_table(spark, tables, "trades"), output_path, "trade_id", "symbol"
    )
    return (
        file_index.selectExpr("group AS symbol", "file_name", "num_rejected")
        .join(jobs.compute_file_stats(spark, output_path), "file_name")
        .groupBy("symbol")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("num_values", "num_rejected", "size_bytes", "total")
            ),
            F.lpad(F.hex(F.max("max_value")), 8, "0").alias("max_record"),
        )
    )


PACKED_WRITE_SQL = """
    SELECT symbol, count(value) AS num_values, count(*) - count(value) AS num_rejected, 4 * count(value) AS size_bytes,
           CAST(coalesce(sum(value), 0) AS DECIMAL(38, 0)) AS total, lpad(hex(max(value)), 8, '0') AS max_record
    FROM (SELECT symbol, CASE WHEN trade_id BETWEEN 0 AND 4294967295 THEN trade_id END AS value FROM trades)
    GROUP BY symbol
"""


def packed_sort(spark: SparkSession, tables: str) -> DataFrame:
    """Sort the values of all valid files into one packed dataset and read them back with their global positions."""
    output_path = scratch_path(spark, "sorted-values")
    jobs.sort_files(spark, _chunks_path(tables), output_path)
    return records.unpack_with_global_positions(read_chunks(spark, output_path))


PACKED_SORT_SQL = f"SELECT row_number() OVER (ORDER BY value) - 1 AS position, value FROM ({PACKED_SCAN_SQL})"


def packed_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact percentiles 0 through 100 across all valid files."""
    return statistics.compute_exact_percentiles(_read_valid_chunks(spark, tables))


PACKED_PERCENTILES_SQL = f"""
    WITH pool AS (SELECT *, count(*) OVER (ORDER BY value) AS num_at_or_below FROM ({PACKED_SORT_SQL})),
    targets AS (SELECT CAST(unnest(range(101)) AS INTEGER) AS percent, count(*) AS n FROM pool)
    SELECT percent, value, num_at_or_below
    FROM targets JOIN pool ON position + 1 = greatest((percent * n + 99) // 100, 1)
"""


def packed_randomness_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each valid file for uniform randomness using its distinct count, chi-square statistic and longest run."""
    return randomness.audit_randomness(_read_repartitioned_valid_chunks(spark, tables))


PACKED_RANDOMNESS_AUDIT_SQL = f"""
    WITH records AS (
        SELECT *, position - row_number() OVER (PARTITION BY file_name, value ORDER BY position) AS run
        FROM ({PACKED_SCAN_SQL})
    ),
    files AS (
        SELECT file_name, count(*) AS num_values, count(DISTINCT value) AS num_distinct FROM records GROUP BY ALL
    ),
    spreads AS (
        SELECT file_name, sum(pow(coalesce(seen, 0) - num_values / 256, 2) / (num_values / 256)) AS chi_square
        FROM (SELECT *, unnest(range(256)) AS top_byte FROM files)
        LEFT JOIN (SELECT file_name, value >> 24 AS top_byte, count(*) AS seen FROM records GROUP BY ALL)
            USING (file_name, top_byte)
        GROUP BY file_name
    ),
    runs AS (
        SELECT file_name, max(seen) AS longest_run
        FROM (SELECT file_name, count(*) AS seen FROM records GROUP BY file_name, value, run)
        GROUP BY file_name
    )
    FROM files JOIN spreads USING (file_name) JOIN runs USING (file_name)
"""


def packed_profile_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct count and quartiles of each valid file."""
    return statistics.estimate_file_profiles(
        _read_repartitioned_valid_chunks(spark, tables)
    )
