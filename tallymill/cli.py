"""The command line: ``python -m tallymill <command>``, or ``spark-submit`` with ``tallymill/__main__.py``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill import plans
from tallymill.functions.times import TIME_UNITS
from tallymill.jobs import bars, corpus, csv_files, feed, ingest, packed
from tallymill.jobs.bar_tables import candle_table
from tallymill.operators.market.archives import DEFAULT_START_DATE, build_symbol_report
from tallymill.operators.market.cleaning import deduplicate_trades
from tallymill.operators.text.report import format_report
from tallymill.scratch import scratch_space
from tallymill.session import build_session
from tallymill.sources.catalog import read_as
from tallymill.sources.hosts import DEFAULT_PARALLEL_FETCHES, open_host
from tallymill.sources.lexicon import read_lexicon
from tallymill.sources.parquet import write_table
from tallymill.sources.trade_store import trade_store
from tallymill.streaming import archives, bursts, dumps, totals
from tallymill.streaming import bars as live_bars
from tallymill.streaming.runner import read_stream

Query = Callable[[SparkSession, str], DataFrame]

# Each streaming job, and the standard table whose schema its input has.
STREAMING_JOBS = {
    "archives": (archives.ingest_published, "trade_archives"),
    "candles": (live_bars.maintain_candles, "trades"),
    "discrete-trades": (live_bars.maintain_discrete_trades, "trade_feed"),
    "bursts": (bursts.maintain_bursts, "trades"),
    "feed-board": (totals.maintain_feed_board, "trade_feed"),
    "articles": (dumps.maintain_articles, "dump_lines"),
    "word-counts": (totals.maintain_word_counts, "articles"),
    "packed-stats": (totals.maintain_packed_stats, "packed_chunks"),
}


def get_named_queries() -> dict[str, Query]:
    """Every query of ``tallymill.plans`` by its name."""
    found = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (importlib.import_module(module.name) for module in found)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }


def _print_rows(rows: DataFrame) -> None:
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _create_packed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write uniform random unsigned 32-bit integers as packed files."""
    size_bytes = packed.create_random_files(
        spark, args.output, int(args.size * packed.GIB), args.seed
    )
    print(f"Wrote {size_bytes} bytes to {args.output}")


def _packed_stats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the exact sum, minimum and maximum of packed files."""
    _print_rows(packed.compute_file_stats(spark, args.input, per_file=not args.as_one))


def _sort_packed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sort the values of packed files into one packed data set."""
    print(
        f"Wrote {packed.sort_files(spark, args.input, args.output)} bytes to {args.output}"
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch daily trade archives into a Parquet store with a folder per symbol and day."""
    requests = ingest.build_requests(
        spark, args.symbols, args.start_date, args.end_date
    )
    outcomes = ingest.ingest(
        requests,
        open_host(spark, args.source, args.fetches),
        args.output,
        resume=args.resume,
    )
    _print_rows(
        outcomes.filter("error IS NOT NULL").select(
            "symbol", "trade_date", "status", "error"
        )
    )
    _print_rows(build_symbol_report(outcomes))


def _mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy daily trade archives unopened into a folder."""
    requests = ingest.build_requests(
        spark, args.symbols, args.start_date, args.end_date
    )
    report = ingest.mirror_archives(
        requests, open_host(spark, args.source, args.fetches), args.output
    )
    _print_rows(report.select("file_name", "size_bytes", "error"))


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn daily CSV files into typed trades and a quarantine of bad lines."""
    load = csv_files.load_csv(spark, args.input, args.output)
    print(
        f"Loaded {load.trades.count()} trades and quarantined {load.quarantine.count()} lines"
    )


def _csv_bars(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build volume-weighted bars per side straight from daily CSV files."""
    print(
        f"Skipped {csv_files.csv_to_bars(spark, args.input, args.output, args.interval).skipped_lines} lines"
    )


def _candles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build candles from trades in Parquet."""
    options = {
        "seed": args.seed,
        "time_unit": args.time_unit,
        "per_symbol": not args.one_series,
    }
    bars.build_candles(
        spark,
        args.input,
        args.output,
        args.interval,
        as_published=args.as_published,
        **options,
    )


def _discrete_trades(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build volume-weighted bars per side from trades in Parquet."""
    options = {"time_unit": args.time_unit, "per_symbol": not args.one_series}
    bars.build_discrete_trades(spark, args.input, args.output, args.interval, **options)


def _roll_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive minute, hour and day candles from saved one-second candles."""
    bars.roll_up_candles(spark, args.input, args.output, time_unit=args.time_unit)


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a Parquet feed of trade deliveries into a trade store."""
    store = trade_store(spark, args.output)
    candles = candle_table(spark, args.candles) if args.candles else None
    if candles and not candles.exists():
        candles.fill(deduplicate_trades(store.read()))
    _print_rows(
        feed.merge_feed(read_as(spark, args.input, "trade_feed"), store, candles)
        .groupBy("change")
        .count()
    )


def _load_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reassemble the articles of dump files into a Parquet table."""
    print(f"Loaded {corpus.load_dump(spark, args.input, args.output).count()} articles")


def _analyze_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the report on the words, abbreviations and names of dump files."""
    findings = corpus.analyze_dump(
        spark, args.input, read_lexicon(spark, args.lexicon), args.full_names
    )
    print(format_report(findings.collect()))


def _merge_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge dump files into a stored corpus by URL."""
    stored = corpus.Corpus(spark, args.output)
    changes = stored.merge(corpus.read_dump(spark, args.input))
    if args.count_words:
        stored.count_words()
    _print_rows(changes.groupBy("change").count())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job, table = STREAMING_JOBS[args.job]
    job(
        read_stream(spark, args.input, table, args.files_per_batch),
        args.output,
        args.every,
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of the standard tables, and save its result or show the first rows."""
    result = get_named_queries()[args.name](spark, args.input)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Spark jobs for trades, text and packed integers."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, argparse.Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        return added

    create = command(_create_packed, "output")
    create.add_argument(
        "--size",
        type=float,
        default=packed.DEFAULT_SIZE_BYTES / packed.GIB,
        help="in GiB (default 2)",
    )
    create.add_argument("--seed", type=int, default=0)
    command(_packed_stats, "input").add_argument(
        "--as-one", action="store_true", help="treat all files as one"
    )
    command(_sort_packed, "input", "output")

    loading = command(_ingest, "output")
    mirroring = command(_mirror, "output")
    for fetching in (loading, mirroring):
        fetching.add_argument("symbols", nargs="+")
        fetching.add_argument(
            "--source",
            required=True,
            help="a base URL, a folder or a .parquet table of archives",
        )
        fetching.add_argument(
            "--start-date", type=date.fromisoformat, default=DEFAULT_START_DATE
        )
        fetching.add_argument(
            "--end-date", type=date.fromisoformat, help="inclusive (default today, UTC)"
        )
        fetching.add_argument(
            "--fetches",
            type=int,
            default=DEFAULT_PARALLEL_FETCHES,
            help="how many run in parallel",
        )
    loading.add_argument(
        "--resume", action="store_true", help="skip the days that are already stored"
    )
    command(_load_csv, "input", "output")
    command(_csv_bars, "input", "output").add_argument(
        "--interval", choices=bars.DISCRETE_INTERVALS, default="1h"
    )

    candles = command(_candles, "input", "output")
    discrete = command(_discrete_trades, "input", "output")
    for building, intervals in (
        (candles, bars.CANDLE_INTERVALS),
        (discrete, bars.DISCRETE_INTERVALS),
    ):
        building.add_argument("--interval", required=True, nargs="+", choices=intervals)
        building.add_argument(
            "--one-series", action="store_true", help="do not keep symbols apart"
        )
    candles.add_argument(
        "--seed", type=int, default=0, help="decides each candle's random price"
    )
    candles.add_argument(
        "--as-published",
        action="store_true",
        help="also skip trades without a price or quantity",
    )
    for timed in (candles, discrete, command(_roll_up, "input", "output")):
        timed.add_argument(
            "--time-unit",
            choices=TIME_UNITS,
            default="ms",
            help="the unit of the input's times",
        )
    command(_merge_feed, "input", "output").add_argument(
        "--candles", help="a table of minute candles to keep in step"
    )

    command(_load_dump, "input", "output")
    analysis = command(_analyze_dump, "input")
    analysis.add_argument(
        "--lexicon", help="a .parquet table or CSV file of word and kind"
    )
    analysis.add_argument(
        "--full-names", action="store_true", help="also list two-word names"
    )
    merging = command(_merge_dump, "input", "output")
    merging.add_argument(
        "--count-words",
        action="store_true",
        help="keep a table of word counts from now on",
    )

    stream = command(_stream, "input", "output")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--every",
        help='keep running and look for new files this often, such as "10 seconds"',
    )
    stream.add_argument("--files-per-batch", type=int)
    query = command(_query, "input")
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--output", metavar="PATH")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command; a bad argument or input path ends it with a short message."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_space(spark):
            args.run(spark, args)
    except ValueError as error:
        parser.error(str(error))
