"""Tests for the CLI commands, each of which reads a Parquet table and writes its result to another."""

import os

import pytest

from tallymill.llm import cli


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(name: str, input_path: str, *options: str):
        cli.main(
            [name, *options, "--input", input_path, "--output", str(tmp_path / name)]
        )
        return spark.read.parquet(str(tmp_path / name))

    return run_command


@pytest.mark.parametrize(
    "command, table, column",
    [
        ("languages", "documents", "segments"),
        ("quality --labels {}/labels.parquet --stratum source", "documents", "kept"),
        ("toxicity --labels {}/labels.parquet", "documents", "predicted"),
        ("near-dedup --max-distance 3", "documents", "text"),
        ("suffix-dedup --min-bytes 100", "documents", "kept_text"),
        ("substring-dedup --window 20", "documents", "kept_text"),
        ("mix src0=2 src1=1 --share 0.1", "documents", "text"),
        ("chat", "conversations", "loss_spans"),
        ("search --queries {}/embeddings.parquet --k 2", "embeddings", "rank"),
    ],
)
def test_command_writes_output(run, sample_tables, command, table, column):
    name, *options = (arg.format(sample_tables) for arg in command.split())
    assert (
        run(name, f"{sample_tables}/{table}.parquet", *options)
        .filter(f"{column} IS NOT NULL")
        .count()
        > 0
    )


def test_decode_reads_encode_output(run, spark, tmp_path):
    spark.createDataFrame(
        [(1, "Hello, world")], "doc_id long, text string"
    ).write.parquet(str(tmp_path / "docs"))
    tokenizer_args = ("--tokenizer", f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    run("encode", str(tmp_path / "docs"), *tokenizer_args)
    assert run("decode", str(tmp_path / "encode"), *tokenizer_args).collect() == [
        (1, "hello</w> ,</w> world</w>")
    ]


def test_rejects_output_path_that_overwrites_input(run, spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "chat"))
    with pytest.raises(SystemExit):
        run("chat", str(tmp_path / "chat"))
