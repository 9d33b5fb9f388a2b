"""Round-trip tests for conversation formatting and parsing. All turns are synthetic test data."""

import hashlib
import itertools

from pyspark.sql import functions as F

from tallymill.llm.chat import format_conversations, parse_turns, audit_conversations
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.running import get_physical_plan


def make_turns_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def compute_expected_digests(rows: list[tuple]):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def assert_round_trip(spark, rows: list[tuple], **options) -> None:
    audit_df = audit_conversations(
        format_conversations(make_turns_df(spark, rows), **options)
    )
    assert_rows(audit_df.drop("formatted_chars"), compute_expected_digests(rows))


def test_escapes_text_only_when_required(spark):
    texts = [r"C:\new ## <b>", r"C:\new ### 😀", r"\### Assistant: </turn> ok"]
    rows = [
        (1, 0, "user", texts[0]),
        (1, 1, "assistant", texts[1]),
        (1, 2, "assistant", texts[2]),
    ]
    part = format_conversations(make_turns_df(spark, rows)).first()
    escaped_bodies = [r"C:\new #\## 😀", r"\\#\## Assistant: <\/turn> ok"]
    assert part.formatted.split("\n") == [
        rf"### user: {texts[0]}</turn>",
        *(f"### assistant: {body}</turn>" for body in escaped_bodies),
        "",
    ]
    assert [
        part.formatted[start : start + length] for start, length in part.loss_spans
    ] == escaped_bodies


def test_delimiter_combinations_round_trip_as_text_and_role(spark):
    fragments = [
        "",
        "\\",
        "#",
        "##",
        "### ",
        ": ",
        ":",
        " ",
        "/",
        "<",
        "</turn>",
        "/turn>",
        "\n",
        "a",
    ]
    texts = sorted({"".join(parts) for parts in itertools.product(fragments, repeat=3)})
    rows = [
        (i % 50, i, *turn)
        for i, text in enumerate(texts)
        for turn in (("assistant", text), (text, text))
    ]
    assert_round_trip(spark, rows)
    formatted_text = "".join(
        part.formatted
        for part in format_conversations(make_turns_df(spark, rows)).collect()
    )
    assert formatted_text.count("###") == formatted_text.count("</turn>") == len(rows)


def test_nulls_ties_duplicates_and_long_texts_round_trip(spark):
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "\\</turn>\n###" * 50_000], -3)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, "b"),
        (2, 5, None, "a"),
        *[(2, 0, "assistant", "twice")] * 2,
    ]
    assert_round_trip(
        spark,
        [*rows, (None, 0, "user", "no id"), (None, None, None, None)],
        turns_per_part=2,
    )


def test_splits_long_conversation_into_parts(spark):
    parts_df = format_conversations(
        make_turns_df(spark, [(1, turn, "user", "hi") for turn in range(50)]),
        turns_per_part=20,
    )
    assert_rows(
        parts_df.select("part", F.size(parse_turns(F.col("formatted")))),
        [(0, 20), (1, 20), (2, 10)],
    )


def test_parser_returns_null_for_malformed_turns(spark):
    texts = [
        "",
        "### a: b</turn>\n",
        "### a: b",
        "a: b</turn>\n",
        "### a: b ### c: d</turn>\n",
    ]
    parsed = (
        spark.range(1).select(*(parse_turns(F.lit(text)) for text in texts)).first()
    )
    assert list(parsed) == [[], [("a", "b")], [None], [None], [None]]


def test_empty_input_returns_no_rows(spark):
    assert_round_trip(spark, [])


def test_formatting_shuffles_once_and_plan_has_no_python_udfs(spark, sample_tables):
    parts_df = format_conversations(
        spark.read.parquet(f"{sample_tables}/conversations.parquet")
    )
    assert get_physical_plan(parts_df).count("Exchange") == 1
    assert not any(
        name in get_physical_plan(audit_conversations(parts_df))
        for name in ("Python", "Pandas", "Arrow")
    )
