"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import date, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq

from tallymill.functions.times import DAY_MS
from tallymill.sources.catalog import table_path
from tests.made_up import Trade


def load(tables: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(tables, name)).to_pylist()
    ]


def group_by(items: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def day_of(trade: Trade) -> tuple[str, date]:
    return trade.symbol, date(1970, 1, 1) + timedelta(days=trade.timestamp // DAY_MS)


def is_finite(number: float | None) -> bool:
    return number is not None and math.isfinite(number)


def is_positive(number: float | None) -> bool:
    return is_finite(number) and number > 0


def load_trades(tables: str) -> list[Trade]:
    return [Trade(**vars(row)) for row in load(tables, "trades")]


def load_valid_trades(tables: str) -> list[Trade]:
    """Load deduplicated trades with a positive price and quantity, sorted by symbol and time."""
    trades_by_key = {
        (trade.symbol, trade.timestamp, trade.trade_id): trade
        for trade in load_trades(tables)
    }
    sorted_trades = (trades_by_key[key] for key in sorted(trades_by_key))
    return [
        trade
        for trade in sorted_trades
        if is_positive(trade.price) and is_positive(trade.quantity)
    ]


def read_first_member(payload: bytes | None) -> tuple[str, list[str]] | None:
    """Return the name and lines of an archive's first member, or None if it is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(payload or b"")) as archive:
            name = archive.namelist()[0]
            lines = re.split("\r?\n", archive.read(name).decode(errors="replace"))
    except (zipfile.BadZipFile, IndexError):
        return None
    return name, lines if lines[-1] else lines[:-1]


def parse_archive_trades(archive: SimpleNamespace) -> list[Trade] | None:
    """Parse the trades in an archive, or return None if the archive is invalid."""

    def parse_bool(text: str) -> bool:
        return bool(["false", "true"].index(text.lower()))

    def parse_line(line: str) -> Trade:
        fields = zip(
            (int, float, float, float, int, parse_bool, parse_bool),
            line.split(","),
            strict=True,
        )
        return Trade(
            archive.symbol,
            *(convert(text) if text else None for convert, text in fields),
        )

    member = read_first_member(archive.payload)
    try:
        return member and [parse_line(line) for line in member[1] if line]
    except ValueError:
        return None


def get_latest_archives(
    tables: str, only_good: bool = False
) -> dict[tuple[str, date], SimpleNamespace]:
    versions = sorted(
        load(tables, "trade_archives"), key=lambda archive: archive.archive_id
    )
    return {
        (row.symbol, row.trade_date): row
        for row in versions
        if not only_good or parse_archive_trades(row) is not None
    }


def get_requested_days(request: SimpleNamespace) -> list[tuple[str, date]]:
    start = request.start_date or date(2025, 1, 1)
    return [
        (request.symbol.upper(), start + timedelta(days))
        for days in range((request.run_date - start).days + 1)
    ]


def tokens(content: str | None, keep: str = "") -> list[str]:
    return re.sub(f"[^а-яёА-ЯЁ{keep} \t-\r]", "", content or "").split()


def roc_area(labels: Iterable[bool], scores: Iterable[float]) -> float:
    by_label = group_by(zip(labels, scores), lambda pair: pair[0])
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for _, pos in by_label[True]
        for _, neg in by_label[False]
    )
    return u_statistic / len(by_label[True]) / len(by_label[False])
