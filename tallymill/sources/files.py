"""Shared storage access: ``SharedPath`` for the driver, and Arrow helpers for file I/O inside tasks."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-zA-Z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


class SharedPath:
    """A path resolved through the session's Hadoop file systems, as in Spark's own readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = _get_hadoop_class(spark, "Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require(self) -> "SharedPath":
        """Return this path, or raise ``ValueError`` if it does not exist."""
        if not self.exists():
            raise ValueError(f"{self} does not exist")
        return self

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def count_children(self, pattern: str) -> int:
        """Count the entries matching the glob ``pattern``; return 0 if this path is not a directory."""
        return len(self._children(pattern))

    def first_child(self, pattern: str) -> str | None:
        """Return the name of an arbitrary entry matching the glob ``pattern``, or ``None`` if there is no match."""
        return next(
            (status.getPath().getName() for status in self._children(pattern)), None
        )

    def _children(self, pattern: str) -> Sequence:
        if not self.is_folder():
            return []
        return self._fs.listStatus(
            self._path, _get_hadoop_class(self._spark, "GlobFilter")(pattern)
        )

    def child_names(self) -> list[str]:
        """The sorted names of this folder's entries; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create a directory at this path, which must not already exist."""
        if self.exists():
            raise FileExistsError(self._text)
        self._fs.mkdirs(self._path)
        self._made_here = True

    def make_file(self, content: bytes = b"") -> None:
        """Create a small file at this path, which must not already exist."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)
        self._made_here = True

    def read_file(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def remove_if_made_here(self) -> None:
        """Recursively delete this path if this instance created it. Pre-existing paths are never deleted."""
        if self._made_here:
            self._fs.delete(self._path, True)
            self._made_here = False

    def remove_at_exit_if_made_here(self) -> None:
        """Like ``remove_if_made_here``, but defer deletion until the JVM exits."""
        if self._made_here:
            self._fs.deleteOnExit(self._path)


def resolve_arrow_path(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a URI from ``SharedPath.qualified`` to an Arrow file system and path."""
    match = _URI_PATTERN.fullmatch(qualified_path)
    if match is None:
        raise ValueError(f"Not a qualified path: {qualified_path}")
    scheme = _ARROW_SCHEMES.get(match["scheme"], match["scheme"])
    return arrow_fs.FileSystem.from_uri(
        f"{scheme}://{match['authority'] or ''}{quote(match['path'])}"
    )


def open_input(qualified_path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = resolve_arrow_path(qualified_path)
    return filesystem.open_input_file(path)


@contextmanager
def atomic_output(qualified_path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so failed or retried tasks leave no partial file."""
    filesystem, path = resolve_arrow_path(qualified_path)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
