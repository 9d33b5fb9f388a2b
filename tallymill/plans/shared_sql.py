"""DuckDB SQL fragments shared by multiple queries."""

FINITE_AMOUNTS = """
    * REPLACE (
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
        CASE WHEN isfinite(quote_qty) THEN quote_qty END AS quote_qty
    )
"""

SIDE = "CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END"

TRADE_DATE = "DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER)"

# Trades with a finite, positive price and quantity, plus their side, minute bucket and trade date.
VALID_TRADES = f"""
    SELECT *, {SIDE} AS side, CAST(floor(timestamp / 60000) AS BIGINT) * 60000 AS open_time, {TRADE_DATE} AS trade_date
    FROM trades
    WHERE isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
"""

DISTINCT_VALID_TRADES = f"SELECT DISTINCT * FROM ({VALID_TRADES})"

CANDLE_COLUMNS = """
    first(price ORDER BY timestamp, trade_id) FILTER (price IS NOT NULL) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY timestamp, trade_id) FILTER (price IS NOT NULL) AS close,
    coalesce(sum(quantity), 0) AS volume,
    count(*) AS num_trades
"""

DISCRETE_COLUMNS = """
    sum(price * quantity) / nullif(sum(quantity) FILTER (price IS NOT NULL), 0) AS vwap_price,
    coalesce(sum(quantity), 0) AS total_quantity,
    coalesce(sum(quote_qty), 0) AS total_quote_qty,
    count(*) AS num_trades
"""

MINUTE_CANDLES = f"SELECT symbol, trade_date, open_time, {CANDLE_COLUMNS} FROM ({VALID_TRADES}) GROUP BY ALL"

# Each dump line with the line number of its article's header.
LINES_WITH_HEADER = r"""
    SELECT *,
           max(CASE WHEN regexp_matches(line, '^https?://[^ \t-\r]+\t[^\t]+\t') THEN line_no END)
               OVER (PARTITION BY file_name ORDER BY line_no) AS header_line_no
    FROM dump_lines
"""

DUMP_ARTICLES = rf"""
    SELECT file_name, header_line_no AS line_no,
           split_part(whole, chr(9), 1) AS url,
           split_part(whole, chr(9), 2) AS title,
           regexp_replace(whole, '^[^\t]*\t[^\t]*\t', '') AS content,
           num_lines
    FROM (
        SELECT file_name, header_line_no, string_agg(line, chr(10) ORDER BY line_no) AS whole, count(*) AS num_lines
        FROM ({LINES_WITH_HEADER})
        WHERE header_line_no IS NOT NULL
        GROUP BY ALL
    )
"""


def bucket_sql(interval_ms: int | str) -> str:
    """Return SQL that floors ``timestamp`` to the start of its ``interval_ms`` bucket."""
    return f"CAST(floor(timestamp / {interval_ms}) AS BIGINT) * {interval_ms}"


def tokens_sql(extra_chars: str, source: str = "articles") -> str:
    """Return SQL that explodes the content of ``source`` into one row per ``token``, with 1-based index ``place``."""
    cleaned = rf"regexp_replace(content, '[^а-яёА-ЯЁ{extra_chars} \t-\r]', '', 'g')"
    return rf"""
        SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (
            SELECT * EXCLUDE (content), regexp_extract_all({cleaned}, '[^ \t-\r]+') AS tokens
            FROM {source}
        )
    """


def words_sql(source: str = "articles") -> str:
    """Return SQL that explodes ``source`` into words, adding ``is_russian``, ``is_latin`` and ``normal_form``."""
    return f"""
        SELECT *,
               regexp_full_match(token, '[а-яёА-ЯЁ]+') AS is_russian,
               regexp_full_match(token, '[A-Za-z]+') AS is_latin,
               replace(lower(token), 'ё', 'е') AS normal_form
        FROM ({tokens_sql("A-Za-z", source)})
        WHERE length(token) >= 2
    """


def token_pairs_sql(extra_chars: str) -> str:
    """Return SQL that pairs each article token with its ``next_token``."""
    return f"""
        SELECT *, lead(token) OVER (PARTITION BY article_id ORDER BY place) AS next_token FROM ({tokens_sql(extra_chars)})
    """
