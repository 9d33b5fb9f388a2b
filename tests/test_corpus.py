"""Tests for reading dump files from disk, the corpus report, and merging dumps into a stored corpus."""

import gzip

import pyarrow.parquet as pq
import pytest

from tallymill.jobs import corpus
from tallymill.operators.text.dumps import assemble_articles
from tallymill.operators.text.report import format_report
from tallymill.sources import layers
from tallymill.sources.lexicon import read_lexicon
from tallymill.sources.lines import read_lines
from tests.comparing import assert_rows
from tests.files import list_data_files, dying_in_write
from tests.made_up import make_articles, make_df

DUMP = """\
строка до заголовка
https://example.org/a\tПервая\tначало

конец
http://example.org/b\tВторая\tодин\tдва
https://example.org/a\tПовтор\t
https://example.org/c без табуляции
"""


def test_load_dump_assembles_expected_articles(spark, tmp_path):
    (tmp_path / "dump.txt").write_text(DUMP, encoding="utf-8")
    assert_rows(
        corpus.load_dump(spark, str(tmp_path / "dump.txt"), str(tmp_path / "out")),
        [
            (2, "dump.txt", 2, "https://example.org/a", "Первая", "начало\n\nконец"),
            (5, "dump.txt", 5, "http://example.org/b", "Вторая", "один\tдва"),
            (
                6,
                "dump.txt",
                6,
                "https://example.org/a",
                "Повтор",
                "\nhttps://example.org/c без табуляции",
            ),
        ],
    )


def test_line_order_is_preserved_across_splits_and_articles_do_not_span_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 4096})
    body = [f"строка {i}" * (i % 4) for i in range(900)] + ["я" * 9000, "конец"]
    files = {
        "a b+c%.txt": ["https://example.org/a\tДлинная\tначало", *body],
        "more/b.txt.gz": ["сирота", ""],
    }
    (tmp_path / "more").mkdir()
    for name, lines in files.items():
        data = "".join(f"{line}\r\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    lines_df = read_lines(spark, str(tmp_path))
    assert_rows(
        lines_df,
        [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ],
    )
    assert_rows(
        assemble_articles(lines_df, block_lines=7).select("content"),
        [("\n".join(["начало", *body]),)],
    )


def test_report_formats_findings_and_handles_empty_sections(spark, tmp_path):
    dump_path = tmp_path / "dump.txt"
    dump_path.write_text(
        "https://example.org/a\tСтатья\t" + 6 * "Анна " + 7 * "Иван " + "электричество",
        encoding="utf-8",
    )
    report = format_report(
        corpus.analyze_dump(spark, str(dump_path), read_lexicon(spark)).collect()
    )
    assert report.splitlines() == [
        *("Articles loaded:", "  1"),
        *("Longest Russian word:", "  электричество 13"),
        *("Mean length of a Russian word:", "  4.64"),
        *("Commonest Latin word:", "  none"),
        *("Mostly capitalized words:", "  none"),
        *("Frequent abbreviations:", "  none"),
        *("Frequent names:", "  Иван 7", "  Анна 6"),
    ]
    dump_path.write_text("")
    findings_df = corpus.analyze_dump(spark, str(dump_path), read_lexicon(spark))
    assert_rows(findings_df, [("articles", "", 0.0), ("average", "", None)])


@pytest.mark.parametrize(
    "failing_write", [None, 1, 2], ids=["undisturbed", "articles", "counts"]
)
def test_merge_updates_word_counts_idempotently(spark, tmp_path, failing_write):
    store = corpus.Corpus(spark, str(tmp_path))
    store.create(
        make_df(spark, "articles", make_articles("старый дом", "дом", None, "сад"))
    )
    store.count_words()
    lines = [
        ("d", 1, "https://example.org/0\tСтатья\tновый Дом"),
        ("d", 2, "https://example.org/9\tСтатья\tёлка сад"),
    ]
    updates_df = assemble_articles(make_df(spark, "dump_lines", lines))
    if failing_write:
        with dying_in_write(failing_write):
            store.merge(updates_df)
    else:
        assert_rows(
            store.merge(updates_df).select("change"), [("updated",), ("inserted",)]
        )
    files_before = list_data_files(tmp_path, "*/*=*")
    assert_rows(store.merge(updates_df).select("change"), 2 * [("unchanged",)])
    assert failing_write or list_data_files(tmp_path, "*/*=*") == files_before
    assert_rows(
        store.articles().select("content"),
        [("новый Дом",), ("дом",), (None,), ("сад",), ("ёлка сад",)],
    )
    assert_rows(
        store.word_counts(), [("новый", 1), ("дом", 2), ("сад", 2), ("елка", 1)]
    )


def test_merge_writes_only_changed_rows_and_preserves_existing_files(spark, tmp_path):
    store = corpus.Corpus(spark, str(tmp_path))
    store.create(make_df(spark, "articles", make_articles(*["старый"] * 2_000)))
    files_before = list_data_files(tmp_path, "articles/*=*")
    lines = [
        ("d", line_no, f"https://example.org/{30 * line_no}\tСтатья\tновый")
        for line_no in range(1, 61)
    ]
    store.merge(assemble_articles(make_df(spark, "dump_lines", lines)))
    files_after = list_data_files(tmp_path, "articles/*=*")
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 60
    )
    assert_rows(
        store.articles().groupBy("content").count(), [("старый", 1_940), ("новый", 60)]
    )


def test_compaction_skips_base_layer_until_deltas_reach_comparable_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "MOST_LAYERS", 2)
    table = layers.LayeredTable(spark, str(tmp_path), "id bigint, turn int", "id")
    expected = {}
    base_snapshots = []
    for batch_id, ids in enumerate(
        [
            range(20),
            range(2),
            range(1, 3),
            range(19, 22),
            range(5, 15),
            range(1),
            range(1),
        ]
    ):
        table.upsert(
            spark.range(ids.start, ids.stop).selectExpr("id", f"{batch_id} AS turn")
        )
        expected |= dict.fromkeys(ids, batch_id)
        assert_rows(table.read(), expected.items())
        base_snapshots.append(list_data_files(tmp_path, "layer=0"))
    assert (
        base_snapshots[0] == base_snapshots[4] != base_snapshots[5] == base_snapshots[6]
        and len(list(tmp_path.glob("layer=*"))) == 3
    )


def test_article_ids_increase_across_dump_files(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    for name in ("b.txt", "a.txt"):
        (tmp_path / "dumps" / name).write_text(DUMP, encoding="utf-8")
    articles_df = corpus.load_dump(
        spark, str(tmp_path / "dumps"), str(tmp_path / "out")
    ).orderBy("file_name", "line_no")
    ids = [row.article_id for row in articles_df.collect()]
    assert len(ids) == 6 and ids == sorted(set(ids))


def test_report_lists_full_names_split_across_lines(spark, tmp_path):
    (tmp_path / "dump.txt").write_text(
        "https://example.org/a\tСтатья\t" + 6 * "Фома\nЛыков и ", encoding="utf-8"
    )
    findings_df = corpus.analyze_dump(
        spark, str(tmp_path), read_lexicon(spark), full_names=True
    )
    assert format_report(findings_df.collect()).endswith(
        "Frequent two-word names:\n  Фома Лыков 6"
    )
