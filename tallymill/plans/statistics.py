"""Statistics and data quality queries on the stored trades."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.market import quality, statistics
from tallymill.plans.shared_sql import (
    CANDLE_COLUMNS,
    DISTINCT_VALID_TRADES,
    FINITE_AMOUNTS,
    TRADE_DATE,
    VALID_TRADES,
    bucket_sql,
)
from tallymill.sources.catalog import read_table


def trades_quality_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate, incomplete, invalid and out-of-sequence trades per symbol and day."""
    return quality.audit(read_table(spark, tables, "trades"))


TRADES_QUALITY_AUDIT_SQL = f"""
    WITH checked AS (
        SELECT {FINITE_AMOUNTS}, {TRADE_DATE} AS trade_date,
               trade_id > min(trade_id) OVER (PARTITION BY symbol) AND NOT EXISTS (
                   FROM trades other WHERE other.symbol = trades.symbol AND other.trade_id = trades.trade_id - 1
               ) AS follows_gap
        FROM trades
    )
    SELECT symbol, trade_date, count(*) AS num_rows, count(DISTINCT trade_id) AS num_trades,
           count(DISTINCT trade_id) FILTER (
               price IS NULL OR quantity IS NULL OR quote_qty IS NULL OR is_buyer_maker IS NULL
           ) AS incomplete,
           count(DISTINCT trade_id) FILTER (price <= 0 OR quantity <= 0) AS not_positive,
           count(DISTINCT trade_id) FILTER (
               abs(quote_qty - price * quantity) > 1e-8 + 1e-6 * abs(price * quantity)
           ) AS quote_mismatch,
           count(DISTINCT trade_id) FILTER (follows_gap) AS after_gap
    FROM checked
    GROUP BY ALL
"""


def trade_id_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find each symbol's missing trade ID ranges, which need to be backfilled."""
    return quality.find_id_gaps(read_table(spark, tables, "trades"))


TRADE_ID_GAPS_SQL = """
    SELECT symbol, trade_id + 1 AS first_missing, lead(trade_id) OVER by_id - 1 AS last_missing,
           lead(trade_id) OVER by_id - 1 - trade_id AS num_missing,
           timestamp AS timestamp_before, lead(timestamp) OVER by_id AS timestamp_after
    FROM (SELECT DISTINCT symbol, trade_id, timestamp FROM trades)
    WINDOW by_id AS (PARTITION BY symbol ORDER BY trade_id)
    QUALIFY num_missing > 0
"""


def volume_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute buy and sell volume across 50 price levels per symbol and day."""
    return statistics.compute_volume_profile(read_table(spark, tables, "trades"))


VOLUME_PROFILE_SQL = f"""
    WITH placed AS (
        SELECT *, min(price) OVER today AS low, max(price) OVER today AS high, sum(quantity) OVER today AS day_quantity
        FROM ({VALID_TRADES})
        WINDOW today AS (PARTITION BY symbol, trade_date)
    )
    SELECT symbol, trade_date,
           CAST(if(high = low, 0, least(floor((price - low) / (high - low) * 50), 49)) AS INTEGER) AS level,
           min(price) AS min_price, max(price) AS max_price,
           sum(if(side = 'buy', quantity, 0)) AS buy_quantity, sum(if(side = 'sell', quantity, 0)) AS sell_quantity,
           count(*) AS num_trades, sum(quantity) / max(day_quantity) AS volume_share
    FROM placed
    GROUP BY ALL
"""


def trade_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate trade size quantiles per symbol and side without sorting."""
    return statistics.estimate_size_quantiles(read_table(spark, tables, "trades"))


def price_impact_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Regress each symbol's one-minute returns, in basis points, on order imbalance."""
    return statistics.fit_price_impact(read_table(spark, tables, "trades"))


PRICE_IMPACT_FIT_SQL = f"""
    WITH minutes AS (
        SELECT symbol, open_time, {CANDLE_COLUMNS},
               sum(if(side = 'buy', quantity, 0)) AS bought, sum(if(side = 'sell', quantity, 0)) AS sold
        FROM ({DISTINCT_VALID_TRADES})
        GROUP BY ALL
    )
    SELECT symbol, count(*) AS num_minutes,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
    FROM (SELECT symbol, (bought - sold) / (bought + sold) AS x, 10000 * ln(close / open) AS y FROM minutes)
    GROUP BY symbol
"""


def symbol_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation and beta of each symbol's hourly returns against the top 20 symbols by trade count."""
    return statistics.compute_leader_correlations(read_table(spark, tables, "trades"))


SYMBOL_CORRELATIONS_SQL = f"""
    WITH traded AS (
        SELECT symbol, {bucket_sql(3600000)} AS hour_start, {CANDLE_COLUMNS}
        FROM ({DISTINCT_VALID_TRADES})
        GROUP BY ALL
    ),
    leaders AS (SELECT symbol FROM traded GROUP BY symbol ORDER BY sum(num_trades) DESC, symbol LIMIT 20),
    grid AS (
        SELECT symbol, unnest(generate_series(min(hour_start), max(hour_start), 3600000)) AS hour_start
        FROM traded
        GROUP BY symbol
    ),
    moves AS (
        SELECT symbol, hour_start, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY hour_start)) AS step
        FROM grid ASOF JOIN traded USING (symbol, hour_start)
        QUALIFY step IS NOT NULL
    )
    SELECT own.symbol, other.symbol AS leader, count(*) AS num_hours,
           CASE WHEN min(own.step) < max(own.step) AND min(other.step) < max(other.step)
                THEN corr(own.step, other.step) END AS correlation,
           CASE WHEN min(other.step) < max(other.step) THEN regr_slope(own.step, other.step) END AS beta
    FROM moves own JOIN moves other USING (hour_start)
    WHERE other.symbol IN (FROM leaders) AND own.symbol != other.symbol
    GROUP BY ALL
    HAVING count(*) >= 10
"""
