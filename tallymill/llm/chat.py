r"""Format conversations as training text that is verified to parse back to the same turns, using only SQL functions.

The grammar, in which neither role nor text may contain a marker::

    conversation = turn*
    turn         = "### " role ": " text "</turn>" newline

A backslash before ``#``, ``/``, a space or another backslash is an escape and is removed on parsing; others are kept.
Each turn is rendered, parsed and compared with its source. On a mismatch the next escaping level is applied, so
ordinary text, including code, is left unchanged, and no text can inject a turn.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPENER, SEPARATOR, CLOSER = "### ", ": ", "</turn>\n"

TURNS_PER_PART = 1_024

_MARKER_PATTERN = "###|</turn>"
_TURN_PATTERN = f"(?s)^{OPENER}(.*?){SEPARATOR}(.*)"

# One pattern per escaping level, matching the characters to append a backslash to. The first breaks up markers by
# matching their first character; the second also matches backslashes.
_MARKER_START_PATTERN = "#(?=##)|<(?=/turn>)"
_ESCAPE_PATTERNS = (_MARKER_START_PATTERN, rf"{_MARKER_START_PATTERN}|\\")
_SEPARATOR_START_PATTERN = ":(?= )"


def unescape(content: Column) -> Column:
    """Remove escapes to restore the original role or text."""
    return F.regexp_replace(content, r"\\([#/ \\])", "$1")


def _escape(content: Column, pattern: str) -> Column:
    return F.regexp_replace(content, pattern, r"$0\\")


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(OPENER), turn["role"], F.lit(SEPARATOR), turn["text"], F.lit(CLOSER)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs, with a null for each malformed segment."""

    def parse_segment(segment: Column) -> Column:
        is_turn = segment.rlike(_TURN_PATTERN) & ~F.substr(
            segment, F.lit(len(OPENER) + 1)
        ).rlike(_MARKER_PATTERN)
        return F.when(
            is_turn,
            _build_turn(
                *(
                    unescape(F.regexp_extract(segment, _TURN_PATTERN, group))
                    for group in (1, 2)
                )
            ),
        )

    segments = F.split(formatted, CLOSER)
    turns = F.transform(F.slice(segments, 1, F.size(segments) - 1), parse_segment)
    is_terminated = F.endswith(formatted, F.lit(CLOSER)) | (formatted == "")
    return F.when(is_terminated, turns).otherwise(F.concat(turns, F.array(F.lit(None))))


def _escape_minimally(turn: Column) -> Column:
    """Return the least escaped form of ``turn`` that round-trips to exactly that turn."""
    escaped = (
        _build_turn(
            _escape(turn["role"], f"{pattern}|{_SEPARATOR_START_PATTERN}"),
            _escape(turn["text"], pattern),
        )
        for pattern in _ESCAPE_PATTERNS
    )
    attempts = (
        F.when(parse_turns(_render_turn(candidate)) == F.array(turn), candidate)
        for candidate in (turn, *escaped)
    )
    return F.coalesce(*attempts, F.raise_error("A turn does not survive formatting"))


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text; other columns are ignored.

    Returns ``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``: the ``start`` (zero-based, in code
    points) and ``length`` of each ``trained_role`` text. Each part covers ``turns_per_part`` turn numbers, so very
    long conversations are split across tasks; concatenating the parts in order gives the full conversation.

    A null role or text is treated as empty. Rows with a null ``turn`` sort last, and ties are broken by role and then
    text. Duplicate rows become duplicate turns. Rows with a null ``conv_id`` form one conversation. Text is never
    truncated, and empty input produces no rows.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    source = _build_turn(
        *(
            F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
            for name in ("role", "text")
        )
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "source")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("form.text")
    start = F.sum(F.length("rendered")).over(running_window) - len(CLOSER) - length
    span = F.struct(start.cast("int").alias("start"), length.alias("length"))
    return (
        turns.select("conv_id", turn_number.alias("turn"), source.alias("source"))
        .withColumn("part", F.expr(f"turn DIV {turns_per_part}"))
        .repartition("conv_id", "part")
        .withColumn("form", _escape_minimally(F.col("source")))
        .withColumn("rendered", _render_turn(F.col("form")))
        .withColumns(
            {
                "place": F.row_number().over(running_window),
                "span": F.when(F.col("source.role") == trained_role, span),
            }
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "rendered", "span"))).alias(
                "turns"
            )
        )
        .select(
            "conv_id",
            "part",
            F.array_join("turns.rendered", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Audit the output of ``format_conversations`` using only its text and spans.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` over the newline-terminated roles and texts, ``loss_chars``
    and ``loss_sha256`` over all text covered by the loss mask, and ``formatted_chars``. Parts are parsed independently
    and collected into one row per conversation only because a digest cannot be computed in parallel.
    """
    turns = parse_turns(F.col("formatted"))
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_part = F.struct(
        "part",
        lines.alias("lines"),
        F.array_join(
            extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("trained"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(flatten(parts.lines))) AS n_turns",
        "sha2(array_join(flatten(parts.lines), ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.trained, ''))) AS loss_chars",
        "sha2(array_join(parts.trained, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
