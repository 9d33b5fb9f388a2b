"""Test data builders. All data is synthetic, including the names, prices and deliberately corrupted files."""

import io
import random
import struct
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tallymill.sources.catalog import SCHEMAS

NEW_YEAR_MS = 1_735_689_600_000
NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}

# Two trades share a timestamp, five fall on bucket boundaries, one has zero volume and one a mismatched quote quantity.
EIGHT_TRADES_CSV = """\
1,100,1,100,1735689600000,False,True
2,102,3,306,1735689600000,False,True
3,99,2,198,1735689600249,True,True
4,101,2,202,1735689600250,True,True
5,103,1,103,1735689600500,False,True
6,98,4,392,1735689600999,True,True
7,105,0,0,1735689601000,False,True
8,110,2,221,1735689660000,True,True
"""


class Trade(NamedTuple):
    symbol: str
    trade_id: int
    price: float | None = 1.0
    quantity: float | None = 1.0
    quote_qty: float | None = 1.0
    timestamp: int = NEW_YEAR_MS
    is_buyer_maker: bool | None = False
    is_best_match: bool | None = True


def january(day: int) -> date:
    return date(2025, 1, day)


def epoch_ms_to_datetime(epoch_ms: int, microseconds: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=epoch_ms, microseconds=microseconds
    )


def make_delivery(delivery_id: int, trade: Trade, delay_us: int = 0) -> tuple:
    return (delivery_id, *trade, epoch_ms_to_datetime(trade.timestamp, delay_us))


def make_archive(
    archive_id: int, symbol: str, day: int, payload: bytes | None
) -> tuple:
    return (
        archive_id,
        symbol,
        january(day),
        epoch_ms_to_datetime(NEW_YEAR_MS + day * DAY_MS),
        payload,
    )


def make_articles(*contents: str | None) -> list[tuple]:
    return [
        (article_id, f"https://example.org/{article_id}", "Статья", content)
        for article_id, content in enumerate(contents)
    ]


def make_zip(*members: str | bytes, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive with members named in reverse alphabetical order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in zip("zyx", members):
            archive.writestr(f"{name}.csv", content)
    return buffer.getvalue()


def make_zip_with_bad_checksum(text: str) -> bytes:
    """Zip ``text`` and change its last digit 1 to a 2, a corruption that only the checksum can detect."""
    before, _, after = text.rpartition("1")
    return make_zip(text, compression=zipfile.ZIP_STORED).replace(
        text.encode(), f"{before}2{after}".encode()
    )


def packed(*values: int) -> bytes:
    return struct.pack(f">{len(values)}I", *values)


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the catalog schema for ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def _generate_random_walk(
    rng: random.Random,
    symbol: str,
    count: int,
    trade_id: int,
    timestamp: int,
    gaps_ms: list[int],
) -> list[Trade]:
    """Generate random-walk trades with runs of same-price fills, ID gaps, price spikes and invalid numeric values."""

    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice([None, NAN, INFINITY, -INFINITY, 0.0, -2.0])
            if rng.random() < 0.04
            else value
        )

    trades, price, is_sell = [], 100.0, False
    for _ in range(count):
        trade_id += rng.choices([1, 2, 9], [30, 1, 1])[0]
        if rng.random() < 0.5:
            timestamp += rng.choice(gaps_ms)
            price += rng.choice([-0.25, -0.125, 0, 0.125, 0.25])
            is_sell = rng.choice([True, True, False, False, None])
        fill_price = price * rng.choices([1, 1.25, 0.75], [80, 1, 1])[0]
        quantity = rng.randint(1, 80) / 4
        amounts = map(
            maybe_corrupt,
            (fill_price, quantity, fill_price * quantity + (rng.random() < 0.05)),
        )
        trades.append(
            Trade(
                symbol, trade_id, *amounts, timestamp, is_sell, rng.choice([True, None])
            )
        )
    return trades


def _generate_edge_case_trades(rng: random.Random) -> list[Trade]:
    boundary_gaps_ms = [
        0,
        1,
        249,
        250,
        1000,
        1001,
        30_000,
        30_001,
        MINUTE_MS,
        MINUTE_MS + 1,
        9 * MINUTE_MS,
        5 * HOUR_MS,
    ]
    trades = [
        *_generate_random_walk(
            rng, "BUSY", 700, 2**32 - 400, NEW_YEAR_MS, boundary_gaps_ms
        ),
        *_generate_random_walk(
            rng, "busy", 60, -30, NEW_YEAR_MS + 2 * DAY_MS, boundary_gaps_ms
        ),
        *_generate_random_walk(rng, "INSTANT", 400, 0, NEW_YEAR_MS + 60 * HOUR_MS, [0]),
        *_generate_random_walk(
            rng,
            "A/B=C %1",
            80,
            2**62,
            NEW_YEAR_MS,
            [*boundary_gaps_ms, DAY_MS - MINUTE_MS, DAY_MS],
        ),
        *_generate_random_walk(rng, "007", 80, 0, -8 * HOUR_MS - 1, boundary_gaps_ms),
        *(
            Trade("FLAT", trade_id, 0.5, timestamp=NEW_YEAR_MS + trade_id * HOUR_MS)
            for trade_id in range(30)
        ),
        *(Trade("SWEEP", trade_id) for trade_id in range(90)),
        Trade("", 1),
        Trade("UNPRICED", 1, price=None, quantity=None, quote_qty=None),
        Trade("ALONE", 1, timestamp=NEW_YEAR_MS - 9 * DAY_MS),
    ]
    return trades + rng.choices(trades, k=60) + 100 * trades[:1]


def _generate_edge_case_feed(rng: random.Random, trades: list[Trade]) -> list[tuple]:
    new_trades = _generate_random_walk(
        rng, "BUSY", 80, 2**33, NEW_YEAR_MS + 7 * DAY_MS, [0, 400]
    ) + _generate_random_walk(rng, "NEW", 9, 0, NEW_YEAR_MS, [5])
    base_trades = rng.sample(trades, 30) + new_trades
    feed_trades = [
        *base_trades,
        *rng.choices(base_trades, k=20),
        *(
            trade._replace(price=rng.choice([None, NAN, 7.0]))
            for trade in rng.choices(base_trades, k=20)
        ),
        *(
            trade._replace(timestamp=trade.timestamp + rng.choice([-DAY_MS, 61_000]))
            for trade in rng.choices(base_trades, k=30)
        ),
        Trade("ALONE", 1, timestamp=NEW_YEAR_MS),
        Trade("UNPRICED", 2, price=NAN),
    ]
    rng.shuffle(feed_trades)
    delays_us = [-1500, 0, 0, 0, 700, 600_000_000, 600_000_001, 600_001_000]
    return [
        make_delivery(delivery_id, trade, rng.choice(delays_us))
        for delivery_id, trade in enumerate(feed_trades)
    ]


def _generate_edge_case_csv_lines() -> list[tuple]:
    lines = [
        "trade_id,price,quantity,quote_qty,timestamp,is_buyer_maker,is_best_match",
        *2 * EIGHT_TRADES_CSV.splitlines(),
        *(
            "",
            " ",
            ",,,,,,",
            ",,,,,",
            ",,,,,,,",
            "1;2;3;4;5;True;True",
            "1,2,3,4,5,True,True,,,",
            "x" * 5000,
        ),
        "+9,1.,.5,-1E+2,1735689600123456,tRUE,FALSE",
        "-9223372036854775808,1e-400,0,,-1,,",
        "00000000000000000000012,2,0,4,99999999999999,true,",
        *(
            f"{invalid},2,3,4,5,True,True"
            for invalid in ("9223372036854775808", "1.0", " 1", "1e3", "+", "١", "0x1")
        ),
        *(
            f"1,{invalid},3,4,5,True,True"
            for invalid in ("NaN", "Infinity", "inf", "1e999", "1d", "1f")
        ),
        *(
            f"1,2,{invalid},4,5,True,True"
            for invalid in (".", "1e", '"2"', "1_0", "9" * 400)
        ),
        *(
            f"1,2,3,4,5,True,{invalid}"
            for invalid in ("t", "yes", "1", "True ", "True\t")
        ),
    ]
    file_names = (
        "ABC-trades-2025-01-01.csv",
        "abc-trades-2025-01-01.csv",
        "nohyphen.csv",
    )
    return [
        (name, line_no, line)
        for name in file_names
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_edge_case_archives(trades: list[Trade]) -> list[tuple]:
    valid_csv = EIGHT_TRADES_CSV
    dirty_csv = "\r\n\n,,,,,,\n9,,1,,1735689600000,,true\n1,7,1,7,1735689600000,,"
    stored_trades = sorted(
        {
            trade
            for trade in trades
            if trade.symbol == "FLAT" and trade.timestamp < NEW_YEAR_MS + DAY_MS
        }
    )
    modified_trades = [
        *stored_trades[2:],
        stored_trades[5]._replace(price=9.0),
        stored_trades[6]._replace(quantity=None),
        Trade("FLAT", 99),
    ]
    flat_csv = "".join(
        ",".join("" if value is None else str(value) for value in trade[1:]) + "\n"
        for trade in modified_trades
    )
    versions = [
        ("ARC", 1, make_zip(valid_csv.replace("100,", "50,"))),
        ("ARC", 1, make_zip(valid_csv)),
        ("ARC", 2, make_zip(valid_csv)),
        ("ARC", 2, b"not an archive"),
        ("ARC", 3, None),
        ("ARC", 4, make_zip()),
        ("ARC", 5, make_zip(valid_csv)[:-30]),
        ("ARC", 6, make_zip_with_bad_checksum(valid_csv)),
        (
            "ARC",
            7,
            make_zip(valid_csv.replace("\n", "\r\n") + dirty_csv, "a second member"),
        ),
        (
            "ARC",
            8,
            make_zip(
                "trade_id,price,quantity,quote_qty,timestamp,is_buyer_maker,is_best_match\n"
                + valid_csv
            ),
        ),
        ("ARC", 9, make_zip(valid_csv.encode() + b"9,\xff\xfe,1\rstill one line\r")),
        ("ARC", 10, make_zip("\n")),
        ("ARC", 11, b""),
        ("BUSY", 1, make_zip(valid_csv)),
        ("BUSY", 1, make_zip("")),
        ("BUSY", 2, make_zip(valid_csv + "1,2,3\n")),
        ("BUSY", 12, make_zip(valid_csv)),
        ("FLAT", 1, make_zip(flat_csv + ",1,1,1,1,,\n")),
    ]
    return [
        make_archive(archive_id, *version)
        for archive_id, version in enumerate(versions, 1)
    ]


GIVEN_NAMES = ["Иван", "Анна", "Пётр", "Ян"]
SURNAMES = ["Петров", "Смирнова", "Волков", "Ли", "Ёлкин", "Зуева"]


def _generate_text(rng: random.Random, num_phrases: int) -> str:
    phrases = """
        дом сад Дом ёлка елка Ёлка ЁЛКА всё все и в кто-то Москва Москва МОСКВА москва После Иван Анна Петров Волков
        др. др. пр. пр он он он. т.е. 1990г. г.Ом Пр. года. ... Spark spark4 data café dом дoм сaд caд abcабв 42 — 🙂
        конец. Вопрос? Да! конец.Начало
    """.split()
    phrases += [
        "т. е.",
        "и т. д. т.п.",
        "дом сад",
        "е\u0308ж",
        "не\u00a0раз",
        "пе\u00adре",
        "ѐЀ \u0085ё",
    ]
    surname_index = rng.randrange(len(SURNAMES))
    phrases += 3 * [f"{given} {SURNAMES[surname_index]}" for given in GIVEN_NAMES]
    separators = 9 * [" "] + ["  ", ", ", "\n", "\t", "\v", "\f"]
    return "".join(
        rng.choice(phrases) + rng.choice(separators) for _ in range(num_phrases)
    )


def _generate_edge_case_articles(rng: random.Random) -> list[tuple]:
    full_names = [f"{given} {surname}" for given in GIVEN_NAMES for surname in SURNAMES]
    contents = [
        *(_generate_text(rng, rng.choice([5, 20, 150])) for _ in range(50)),
        *(
            None,
            "",
            " \n",
            "123 ...",
            "Иван",
            "др.",
            "я" * 3000 + " " + "ё" * 3000,
            " и ".join(full_names),
            "а. " * 9000,
        ),
    ]
    titles = [*full_names[:15], "Статья", "Иван Петров\n", "Иван  Петров"]
    return [
        (
            article_id,
            f"https://example.org/{article_id % 45}",
            rng.choice(titles),
            content,
        )
        for article_id, content in enumerate(contents)
    ]


def _generate_edge_case_dump_lines(
    rng: random.Random, articles: list[tuple]
) -> list[tuple]:
    malformed_headers = ["HTTP://x\tа\tб", "  https://x\tа\tб", "https://x y\tа\tб"]
    malformed_headers += ["https://x\t\tб", "https://\tа\tб", "http://x\tа"]
    first_dump = ["строка до заголовка", ""]
    for _, url, title, content in articles[35:55]:
        first_dump += f"{url}\t{title.strip()}\t{rng.choice([content or '', _generate_text(rng, 200)])}".split(
            "\n"
        )
    second_dump = [
        *malformed_headers,
        "https://example.org/40\tПовтор\t",
        "http://example.org/new\tНовая\tодин\tдва",
        "",
    ]
    second_dump += [
        *malformed_headers,
        "http://example.org/new\tНовая\tдлинная",
        *_generate_text(rng, 900).split("\n"),
        "",
    ]
    files = {
        "dump-1.txt": first_dump,
        "dump-2.txt": second_dump,
        "dump-3.txt": ["без заголовка"],
    }
    return [
        (name, 1 + 300 * index, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _generate_edge_case_chunks(rng: random.Random) -> list[tuple]:
    files = {
        "random.bin": [
            packed(*(rng.getrandbits(32) for _ in range(rng.randrange(30))))
            for _ in range(70)
        ],
        "runs.bin": [
            packed(1, 2, 7),
            *(packed(*[7] * rng.randrange(9)) for _ in range(80)),
            packed(7, 7, 3, 3),
        ],
        "extremes.bin": [
            packed(0, 1, 256, 2**31 - 1),
            packed(2**31, 2**32 - 1, 2**32 - 1),
        ],
        "empty.bin": [b""],
        "single.bin": [packed(258)],
        "cut.bin": [packed(5), packed(1) + b"\xff"],
        "cut-twice.bin": [b"\x00\x01", b"\x02\x03", packed(9)],
    }
    return [
        (name, 3 * index, chunk)
        for name, chunks in files.items()
        for index, chunk in enumerate(chunks)
    ]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate shuffled rows for every catalog table. A fixed seed keeps the output deterministic."""
    rng = random.Random(1)
    trades = _generate_edge_case_trades(rng)
    articles = _generate_edge_case_articles(rng)
    tables = {
        "trades": trades,
        "trade_feed": _generate_edge_case_feed(rng, trades),
        "trade_csv_lines": _generate_edge_case_csv_lines(),
        "trade_archives": _generate_edge_case_archives(trades),
        "ingest_requests": [
            (1, "arc", None, january(12)),
            (2, "Arc", january(2), january(3)),
            (3, "busy", date(2024, 12, 31), january(12)),
            (4, "ARC", january(5), january(4)),
            (5, "nowhere", january(1), january(1)),
        ],
        "dump_lines": _generate_edge_case_dump_lines(rng, articles),
        "articles": articles,
        "name_lexicon": [
            *(
                (word, "given")
                for word in [*GIVEN_NAMES, "Иван", "После", "анна", "Дом "]
            ),
            *((word, "surname") for word in [*SURNAMES[:4], "Иван"]),
            *((word, "stop") for word in ["После", "Москва", "Москва", "Да"]),
        ],
        "packed_chunks": _generate_edge_case_chunks(rng),
    }
    return {
        table_name: rng.sample(rows, len(rows)) for table_name, rows in tables.items()
    }
