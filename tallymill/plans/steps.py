"""Individual pipeline steps exposed as standalone queries for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import text, times
from tallymill.functions import trades as trade
from tallymill.functions.times import (
    HOUR_MS,
    INTERVALS,
    MINUTE_MS,
    SECOND_MS,
    Intervals,
)
from tallymill.jobs import packed as packed_jobs
from tallymill.operators.market import archives, bars
from tallymill.operators.market.csv_lines import parse_trade_lines
from tallymill.operators.ordering import top_k
from tallymill.operators.packed import records
from tallymill.operators.packed.statistics import summarize
from tallymill.operators.text import dumps, tokens, words
from tallymill.operators.text import names as name_search
from tallymill.plans.ingest import ARCHIVE_MIRROR_SQL
from tallymill.plans.names import FULL_NAMES_SQL, LISTED_NAMES_SQL
from tallymill.plans.packed import PACKED_SCAN_SQL
from tallymill.plans.shared_sql import (
    CANDLE_COLUMNS,
    DISCRETE_COLUMNS,
    DUMP_ARTICLES,
    FINITE_AMOUNTS,
    LINES_WITH_HEADER,
    SIDE,
    bucket_sql,
    tokens_sql,
    words_sql,
)
from tallymill.plans.store import TRADES_CSV_LOAD_SQL
from tallymill.plans.words import CAPITALIZED_WORDS_SQL
from tallymill.scratch import scratch_path
from tallymill.sources.catalog import read_articles, read_table, table_path
from tallymill.sources.hosts import TableHost, get_latest_archives
from tallymill.sources.packed import RECORD_BYTES, read_chunks
from tallymill.sources.parquet import repartition_small_scan, write_table
from tallymill.sources.zips import read_member_lines


def _read_packed_chunks(spark: SparkSession, tables: str) -> DataFrame:
    return read_chunks(spark, table_path(tables, "packed_chunks"))


def u32_generate(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """Generate as many uniform random values as fit in the byte size of ``packed_chunks``, with their positions."""
    size_bytes = records.total_bytes(_read_packed_chunks(spark, tables))
    return records.unpack_with_file_positions(
        records.generate_random_chunks(spark, size_bytes // RECORD_BYTES, seed)
    ).drop("file_name")


def u32_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact sum, minimum and maximum across all valid packed files."""
    chunks = packed_jobs.filter_valid_chunks(_read_packed_chunks(spark, tables))
    return summarize(chunks, keys=[]).select("total", "min_value", "max_value")


POOLED_STATS_SQL = f"""
    SELECT CAST(coalesce(sum(value), 0) AS DECIMAL(38, 0)) AS total, min(value) AS min_value, max(value) AS max_value
    FROM ({PACKED_SCAN_SQL})
"""


def u32_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write the chunk table's valid files as one packed dataset and return the value and byte counts."""
    values = records.values(
        packed_jobs.filter_valid_chunks(_read_packed_chunks(spark, tables))
    )
    file_index = packed_jobs.export_column(
        values, scratch_path(spark, "packed-values"), "value"
    )
    return file_index.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("num_values", "size_bytes")
        )
    )


WRITTEN_SIZE_SQL = f"SELECT count(*) AS num_values, 4 * count(*) AS size_bytes FROM ({PACKED_SCAN_SQL})"


def archive_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the archive file name and URL for each requested symbol and day."""
    return archives.build_manifest(
        read_table(spark, tables, "ingest_requests"), TableHost.base_url
    )


ARCHIVE_MANIFEST_SQL = f"SELECT symbol, trade_date, file_name, url, num_requests FROM ({ARCHIVE_MIRROR_SQL})"


def zip_csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read raw CSV lines from the latest archive for each symbol and day, skipping unreadable archives."""
    latest_archives = get_latest_archives(read_table(spark, tables, "trade_archives"))
    return (
        read_member_lines(latest_archives, trade.SYMBOL_DATE_KEY)
        .filter("status = 'ok'")
        .select(*trade.SYMBOL_DATE_KEY, "line_no", "line")
    )


def trades_csv_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Parse CSV lines into typed trades, dropping malformed lines."""
    parsed = parse_trade_lines(
        repartition_small_scan(read_table(spark, tables, "trade_csv_lines"))
    )
    return parsed.filter("status = 'ok'").drop("line", "status")


TRADES_CSV_PARSE_SQL = f"SELECT * EXCLUDE (symbol, status) FROM ({TRADES_CSV_LOAD_SQL}) WHERE status = 'ok'"


def time_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Return each trade with its bucket start time for every named interval."""
    buckets = (
        times.time_bucket("timestamp", interval_ms).alias(f"open_time_{name}")
        for name, interval_ms in INTERVALS.items()
    )
    return read_table(spark, tables, "trades").select(
        *trade.TRADE_KEY, "timestamp", *buckets
    )


TIME_BUCKET_SQL = f"""
    SELECT symbol, trade_id, timestamp,
           {", ".join(f"{bucket_sql(interval_ms)} AS open_time_{name}" for name, interval_ms in INTERVALS.items())}
    FROM trades
"""


def trade_side(spark: SparkSession, tables: str) -> DataFrame:
    """Return each trade with its aggressor side."""
    return read_table(spark, tables, "trades").select(
        *trade.TRADE_KEY, trade.trade_side().alias("side")
    )


TRADE_SIDE_SQL = f"SELECT symbol, trade_id, {SIDE} AS side FROM trades"


def candles(spark: SparkSession, tables: str) -> DataFrame:
    """Build one-minute candles for each symbol."""
    return bars.candles(read_table(spark, tables, "trades"), MINUTE_MS)


MINUTE_CANDLES_SQL = f"""
    SELECT symbol, {bucket_sql(60000)} AS open_time, {CANDLE_COLUMNS}
    FROM (SELECT {FINITE_AMOUNTS} FROM trades)
    GROUP BY ALL
"""


def random_price(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """Return the price of one uniformly sampled trade per symbol and second."""
    sampled = bars.build_candles_with_random_price(
        read_table(spark, tables, "trades"), Intervals("1s"), seed=seed
    )
    return sampled.select("symbol", "open_time", "random")


def parquet_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write the one-minute candles to Parquet and read them back."""
    return write_table(
        candles(spark, tables), scratch_path(spark, "candles"), ["symbol", "open_time"]
    )


def discrete_trades(
    spark: SparkSession, tables: str, interval: str = "1s"
) -> DataFrame:
    """Build VWAP bars per symbol and side, at one-second intervals by default."""
    return bars.discrete_trades(
        read_table(spark, tables, "trades"), Intervals(interval)
    ).drop("interval_ms")


def sort_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Return hourly VWAP bars for all symbols, sorted by time, symbol and side (buys before sells)."""
    return discrete_trades(spark, tables, "1h").orderBy("open_time", "symbol", "side")


def _discrete_sql(interval_ms: int) -> str:
    return f"""
        SELECT symbol, {bucket_sql(interval_ms)} AS open_time, {SIDE} AS side, {DISCRETE_COLUMNS}
        FROM (SELECT {FINITE_AMOUNTS} FROM trades)
        GROUP BY ALL
    """


SECOND_BARS_SQL = _discrete_sql(SECOND_MS)
HOURLY_TAPE_SQL = f"{_discrete_sql(HOUR_MS)} ORDER BY open_time, symbol, side"


def article_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the dump's article header lines into URL, title and first line of content."""
    return dumps.extract_headers(read_table(spark, tables, "dump_lines"))


ARTICLE_HEADERS_SQL = rf"""
    SELECT file_name, line_no, split_part(line, chr(9), 1) AS url, split_part(line, chr(9), 2) AS title,
           regexp_replace(line, '^[^\t]*\t[^\t]*\t', '') AS content
    FROM ({LINES_WITH_HEADER})
    WHERE line_no = header_line_no
"""


def record_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Forward-fill the header line number across the lines of each dump file."""
    return dumps.assign_lines_to_articles(
        read_table(spark, tables, "dump_lines")
    ).select("file_name", "line_no", "header_line_no")


RECORD_FILL_SQL = (
    f"SELECT file_name, line_no, header_line_no FROM ({LINES_WITH_HEADER})"
)


def articles_assemble(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble dump lines into articles, each with its source line count."""
    return dumps.assemble_articles(read_table(spark, tables, "dump_lines"))


ARTICLES_ASSEMBLE_SQL = DUMP_ARTICLES


def article_body(spark: SparkSession, tables: str) -> DataFrame:
    """Return the text after the header line for each multiline article."""
    body_expr = "substring(content, instr(content, '\\n') + 1) AS content_rest"
    return (
        articles_assemble(spark, tables)
        .filter("num_lines > 1")
        .selectExpr("file_name", "line_no", body_expr)
    )


ARTICLE_BODY_SQL = f"""
    SELECT file_name, header_line_no AS line_no, string_agg(line, chr(10) ORDER BY owned.line_no) AS content_rest
    FROM ({LINES_WITH_HEADER}) owned
    WHERE owned.line_no > header_line_no
    GROUP BY file_name, header_line_no
"""


def article_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the articles in the dump using only the header lines."""
    return article_headers(spark, tables).agg(F.count("*").alias("num_articles"))


ARTICLE_COUNT_SQL = f"SELECT count(*) AS num_articles FROM ({DUMP_ARTICLES})"


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per raw word occurrence in the stored articles."""
    return tokens.explode_words(read_articles(spark, tables), "article_id")


WORD_OCCURRENCES_SQL = f"SELECT article_id, token AS raw_word FROM ({words_sql()})"


def _word_counts(spark: SparkSession, tables: str) -> DataFrame:
    return words.word_counts(tokens.count_raw_tokens(read_articles(spark, tables)))


def normalize_word(spark: SparkSession, tables: str) -> DataFrame:
    """Return each distinct raw word with its normalized form."""
    return (
        _word_counts(spark, tables)
        .select("raw_word")
        .distinct()
        .withColumn("word", text.normalized("raw_word"))
    )


NORMAL_FORMS_SQL = (
    f"SELECT DISTINCT token AS raw_word, normal_form AS word FROM ({words_sql()})"
)


def script_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Flag whether each distinct raw word contains only Russian or only Latin letters."""
    flags = {
        "is_russian": text.is_russian("raw_word"),
        "is_latin": text.is_latin("raw_word"),
    }
    return _word_counts(spark, tables).select("raw_word").distinct().withColumns(flags)


SCRIPT_FLAGS_SQL = (
    f"SELECT DISTINCT token AS raw_word, is_russian, is_latin FROM ({words_sql()})"
)


def lexicon_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return every occurrence of a token that the lexicon lists as a name, excluding stop words."""
    name_col = F.explode(text.tokens("content", text.NAME_CHARACTERS)).alias("name")
    occurrences = read_articles(spark, tables).select("article_id", name_col)
    return name_search.filter_by_lexicon(
        occurrences, read_table(spark, tables, "name_lexicon"), "name"
    )


LEXICON_FILTER_SQL = f"""
    SELECT article_id, token AS name
    FROM ({tokens_sql("")})
    WHERE token IN (SELECT word FROM name_lexicon WHERE kind IN ('given', 'surname'))
      AND token NOT IN (SELECT word FROM name_lexicon WHERE kind = 'stop')
"""


def names(spark: SparkSession, tables: str) -> DataFrame:
    """Return the union of frequent single-word lexicon names and frequent two-word names."""
    articles = read_articles(spark, tables)
    lexicon = read_table(spark, tables, "name_lexicon")
    lexicon_name_counts = name_search.count_lexicon_names(
        tokens.count_raw_tokens(articles), lexicon
    )
    return lexicon_name_counts.unionByName(name_search.full_names(articles, lexicon))


ALL_NAMES_SQL = f"SELECT name, count FROM ({LISTED_NAMES_SQL}) UNION ALL SELECT name, count FROM ({FULL_NAMES_SQL})"


def top_k_report(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent words that are usually capitalized, without a full sort."""
    return top_k(
        words.capitalized_words(_word_counts(spark, tables)), "total_count", "word", k
    )


TOP_CAPITALIZED_SQL = (
    f"SELECT * EXCLUDE (position) FROM ({CAPITALIZED_WORDS_SQL}) WHERE position <= 20"
)
