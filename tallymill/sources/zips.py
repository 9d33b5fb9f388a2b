"""Read the first member of each ZIP archive as lines of text.

Each archive is a row with either its bytes in ``payload`` or a fully qualified location in ``path``. Tasks only
decompress, one bounded block at a time and without extracting to disk; Spark then splits the blocks into lines.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from enum import Enum, auto
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.sources.files import open_input

BLOCK_BYTES = 1 << 20
BATCH_CHARACTERS = 8 << 20
_MIN_ARCHIVE_BYTES = 22

# Exceptions that the ZIP reader and its decompressors raise on corrupt data.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    ValueError,
    RuntimeError,
    OSError,
)


class CorruptArchivePolicy(Enum):
    """How to handle an archive that cannot be read in full."""

    # Emit only an error. Large members are decompressed twice, because the checksum is only verified at the end.
    REPLACE = auto()
    # Emit the data read so far, followed by an error.
    APPEND = auto()


class StorageError(Exception):
    """A storage failure that does not imply a corrupt archive. It fails the task so that Spark retries it."""


class _StorageFileWrapper(io.RawIOBase):
    """File wrapper that distinguishes storage read failures from the ``OSError`` raised on corrupt data."""

    def __init__(self, file: IO[bytes]):
        self._file = file

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(None if size < 0 else size)
        except OSError as error:
            raise StorageError(str(error)) from error


class _LineBlock(NamedTuple):
    """Complete lines of a member, joined by LF. ``text`` is None for an empty member; ``error`` is set on failure."""

    member: str | None = None
    first_line_no: int = 0
    text: str | None = None
    error: str | None = None


_BLOCK_SCHEMA = "member string, first_line_no bigint, text string, error string"
_BLOCK_ARROW_TYPES = (pa.string(), pa.int64(), pa.string(), pa.string())


def _iter_line_aligned_blocks(stream: IO[bytes]) -> Iterator[str]:
    """Yield text blocks that end on a line boundary, with the trailing newline removed."""
    while block := stream.read(BLOCK_BYTES):
        if not block.endswith(b"\n"):
            block += stream.readline()
        yield block.replace(b"\r\n", b"\n").removesuffix(b"\n").decode(
            "utf-8", "replace"
        )


def _iter_member_blocks(
    source: bytes | str | None, on_corrupt: CorruptArchivePolicy
) -> Iterator[_LineBlock]:
    if source is None:
        yield _LineBlock(error="the archive has no content")
        return
    with (
        io.BytesIO(source) if isinstance(source, bytes) else open_input(source)
    ) as file:
        try:
            if file.seek(0, io.SEEK_END) < _MIN_ARCHIVE_BYTES:
                raise zipfile.BadZipFile("File is not a zip file: it is too short")
            with zipfile.ZipFile(_StorageFileWrapper(file)) as archive:
                if not archive.infolist():
                    raise zipfile.BadZipFile("the archive has no members")
                member = archive.infolist()[0]
                # Small members need no validation pass: reading their first block already verifies the checksum.
                if (
                    on_corrupt is CorruptArchivePolicy.REPLACE
                    and member.file_size >= BLOCK_BYTES
                ):
                    with archive.open(member) as stream:
                        while stream.read(BLOCK_BYTES):
                            pass
                line_no = 1
                with archive.open(member) as stream:
                    for text in _iter_line_aligned_blocks(stream):
                        yield _LineBlock(member.filename, line_no, text)
                        line_no += text.count("\n") + 1
                if line_no == 1:
                    yield _LineBlock(member.filename)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield _LineBlock(error=f"{type(error).__name__}: {error}")


def _blocks_to_record_batch(
    keys: pa.RecordBatch, rows: list[int], blocks: list[_LineBlock]
) -> pa.RecordBatch:
    columns = [
        pa.array(values, arrow_type)
        for values, arrow_type in zip(zip(*blocks), _BLOCK_ARROW_TYPES)
    ]
    return pa.record_batch(
        [*keys.take(rows).columns, *columns], [*keys.schema.names, *_LineBlock._fields]
    )


def _decompress_archives(
    batches: Iterable[pa.RecordBatch], source: str, on_corrupt: CorruptArchivePolicy
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.drop_columns([source])
        row_indices, blocks, num_chars = [], [], 0
        for row_index, archive in enumerate(batch[source]):
            for block in _iter_member_blocks(archive.as_py(), on_corrupt):
                row_indices.append(row_index)
                blocks.append(block)
                num_chars += len(block.text or "")
                if num_chars >= BATCH_CHARACTERS:
                    yield _blocks_to_record_batch(keys, row_indices, blocks)
                    row_indices, blocks, num_chars = [], [], 0
        if row_indices:
            yield _blocks_to_record_batch(keys, row_indices, blocks)


def read_member_blocks(
    archives: DataFrame, keys: Sequence[str], on_corrupt: CorruptArchivePolicy
) -> DataFrame:
    """Read each archive's first member as blocks: ``keys``, ``member``, ``first_line_no``, ``text`` and ``error``."""
    source = "payload" if "payload" in archives.columns else "path"
    schema = f"{archives.select(*keys).schema.toDDL()}, {_BLOCK_SCHEMA}"
    return archives.select(*keys, source).mapInArrow(
        lambda batches: _decompress_archives(batches, source, on_corrupt), schema
    )


def explode_block_lines(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the output of ``read_member_blocks`` into one row per line.

    Returns ``keys``, ``line_no``, ``status``, ``member``, ``line`` and ``error``. Lines are numbered from 1 and have
    status ``ok``. An empty member yields one ``empty`` row, and a corrupt archive yields one ``unreadable`` row.
    """
    return blocks.selectExpr(
        "*", r"posexplode_outer(split(text, '\n')) AS (place, line)"
    ).selectExpr(
        *keys,
        "first_line_no + zeroifnull(place) AS line_no",
        "CASE WHEN error IS NOT NULL THEN 'unreadable' WHEN line IS NULL THEN 'empty' ELSE 'ok' END AS status",
        "member",
        "line",
        "error",
    )


def read_member_lines(archives: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read each archive's first member as lines, in the format of ``explode_block_lines``.

    Each archive is decompressed by a single task, but its blocks are then rebalanced across partitions.
    """
    blocks = read_member_blocks(archives, keys, CorruptArchivePolicy.REPLACE)
    return explode_block_lines(blocks.hint("rebalance", *keys, "first_line_no"), keys)
