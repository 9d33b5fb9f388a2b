"""Every query with a reference SQL statement returns the same results as that statement."""

import pytest

from tallymill.plans import (
    bars,
    dumps,
    ingest,
    names,
    packed,
    sequences,
    series,
    statistics,
    steps,
    store,
    streams,
    words,
)
from tests.comparing import assert_matches_sql

STATEMENTS = {
    packed.packed_scan: packed.PACKED_SCAN_SQL,
    packed.packed_file_stats: packed.PACKED_FILE_STATS_SQL,
    packed.packed_write: packed.PACKED_WRITE_SQL,
    packed.packed_sort: packed.PACKED_SORT_SQL,
    packed.packed_percentiles: packed.PACKED_PERCENTILES_SQL,
    packed.packed_randomness_audit: packed.PACKED_RANDOMNESS_AUDIT_SQL,
    ingest.archive_mirror: ingest.ARCHIVE_MIRROR_SQL,
    store.trades_csv_load: store.TRADES_CSV_LOAD_SQL,
    store.csv_to_discrete_trades: store.CSV_TO_DISCRETE_TRADES_SQL,
    store.trades_write_daily: store.TRADES_WRITE_DAILY_SQL,
    store.trades_upsert: store.TRADES_UPSERT_SQL,
    store.candles_incremental_merge: store.CANDLES_INCREMENTAL_MERGE_SQL,
    bars.discrete_trades_build: bars.DISCRETE_TRADES_BUILD_SQL,
    bars.candles_rollup: bars.CANDLES_ROLLUP_SQL,
    bars.trades_range_scan: bars.TRADES_RANGE_SCAN_SQL,
    series.candles_gap_filled: series.CANDLES_GAP_FILLED_SQL,
    series.order_flow_bars: series.ORDER_FLOW_BARS_SQL,
    series.candle_moving_bands: series.CANDLE_MOVING_BANDS_SQL,
    series.rolling_day_ticker: series.ROLLING_DAY_TICKER_SQL,
    series.daily_price_risk: series.DAILY_PRICE_RISK_SQL,
    series.breakout_backtest: series.BREAKOUT_BACKTEST_SQL,
    sequences.running_day_vwap: sequences.RUNNING_DAY_VWAP_SQL,
    sequences.turnover_bars: sequences.TURNOVER_BARS_SQL,
    sequences.price_spikes: sequences.PRICE_SPIKES_SQL,
    sequences.aggregate_trades: sequences.AGGREGATE_TRADES_SQL,
    sequences.trade_markouts: sequences.TRADE_MARKOUTS_SQL,
    statistics.trades_quality_audit: statistics.TRADES_QUALITY_AUDIT_SQL,
    statistics.trade_id_gaps: statistics.TRADE_ID_GAPS_SQL,
    statistics.volume_profile: statistics.VOLUME_PROFILE_SQL,
    statistics.price_impact_fit: statistics.PRICE_IMPACT_FIT_SQL,
    statistics.symbol_correlations: statistics.SYMBOL_CORRELATIONS_SQL,
    dumps.dump_line_owners: dumps.DUMP_LINE_OWNERS_SQL,
    dumps.dump_to_articles: dumps.DUMP_TO_ARTICLES_SQL,
    dumps.dump_analysis_report: dumps.DUMP_ANALYSIS_REPORT_SQL,
    dumps.articles_upsert: dumps.ARTICLES_UPSERT_SQL,
    dumps.word_counts_incremental: dumps.WORD_COUNTS_INCREMENTAL_SQL,
    words.word_table: words.WORD_TABLE_SQL,
    words.article_keywords: words.ARTICLE_KEYWORDS_SQL,
    words.longest_word: words.LONGEST_WORD_SQL,
    words.avg_word_length: words.AVG_WORD_LENGTH_SQL,
    words.top_latin_word: words.TOP_LATIN_WORD_SQL,
    words.capitalized_words: words.CAPITALIZED_WORDS_SQL,
    words.proper_nouns: words.PROPER_NOUNS_SQL,
    words.word_frequency_ranks: words.WORD_FREQUENCY_RANKS_SQL,
    words.article_profiles: words.ARTICLE_PROFILES_SQL,
    words.spelling_variants: words.SPELLING_VARIANTS_SQL,
    words.mixed_script_words: words.MIXED_SCRIPT_WORDS_SQL,
    words.word_collocations: words.WORD_COLLOCATIONS_SQL,
    words.abbreviations: words.ABBREVIATIONS_SQL,
    words.compound_abbreviations: words.COMPOUND_ABBREVIATIONS_SQL,
    words.stable_abbreviations: words.STABLE_ABBREVIATIONS_SQL,
    names.listed_names: names.LISTED_NAMES_SQL,
    names.full_names: names.FULL_NAMES_SQL,
    names.name_index: names.NAME_INDEX_SQL,
    names.person_cooccurrence: names.PERSON_COOCCURRENCE_SQL,
    names.person_circles: names.PERSON_CIRCLES_SQL,
    streams.stream_candles: streams.STREAM_CANDLES_SQL,
    streams.stream_discrete_trades: streams.STREAM_DISCRETE_TRADES_SQL,
    streams.stream_feed_monitor: streams.STREAM_FEED_MONITOR_SQL,
    streams.stream_trade_bursts: streams.STREAM_TRADE_BURSTS_SQL,
    streams.stream_dump_articles: streams.STREAM_DUMP_ARTICLES_SQL,
    streams.stream_word_counts: streams.STREAM_WORD_COUNTS_SQL,
    streams.stream_packed_stats: streams.STREAM_PACKED_STATS_SQL,
    steps.u32_stats: steps.POOLED_STATS_SQL,
    steps.u32_write: steps.WRITTEN_SIZE_SQL,
    steps.archive_manifest: steps.ARCHIVE_MANIFEST_SQL,
    steps.trades_csv_parse: steps.TRADES_CSV_PARSE_SQL,
    steps.time_bucket: steps.TIME_BUCKET_SQL,
    steps.trade_side: steps.TRADE_SIDE_SQL,
    steps.candles: steps.MINUTE_CANDLES_SQL,
    steps.parquet_write: steps.MINUTE_CANDLES_SQL,
    steps.discrete_trades: steps.SECOND_BARS_SQL,
    steps.sort_bars: steps.HOURLY_TAPE_SQL,
    steps.article_headers: steps.ARTICLE_HEADERS_SQL,
    steps.record_fill: steps.RECORD_FILL_SQL,
    steps.articles_assemble: steps.ARTICLES_ASSEMBLE_SQL,
    steps.article_body: steps.ARTICLE_BODY_SQL,
    steps.article_count: steps.ARTICLE_COUNT_SQL,
    steps.tokenize: steps.WORD_OCCURRENCES_SQL,
    steps.normalize_word: steps.NORMAL_FORMS_SQL,
    steps.script_flags: steps.SCRIPT_FLAGS_SQL,
    steps.lexicon_filter: steps.LEXICON_FILTER_SQL,
    steps.names: steps.ALL_NAMES_SQL,
    steps.top_k_report: steps.TOP_CAPITALIZED_SQL,
}


@pytest.mark.parametrize(
    "statement",
    [
        pytest.param(sql, marks=pytest.mark.query(run=query), id=query.__name__)
        for query, sql in STATEMENTS.items()
    ],
)
def test_query_matches_reference_sql(result, tables, statement):
    assert result.num_rows > 0
    assert_matches_sql(result, statement, tables)
