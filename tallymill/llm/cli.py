"""The command line: ``python -m tallymill.llm <command>`` reads a Parquet table and writes an operator's result."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallymill.llm.bpe import encoding
from tallymill.llm.chat import format_conversations
from tallymill.llm.language.identify import fit_language_tagger, identify_languages
from tallymill.llm.mixing import mix_sources, weights_by_name
from tallymill.llm.quality.rules import evaluate_quality
from tallymill.llm.repeats.substring_dedup import remove_repeated_words
from tallymill.llm.repeats.suffix_dedup import remove_repeated_bytes
from tallymill.llm.search import quantize_embeddings, top_inner_products
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.toxicity.classifier import fit_toxicity_classifier, score_toxicity
from tallymill.scratch import scratch_space
from tallymill.session import build_session
from tallymill.sources.parquet import (
    read_parquet,
    require_source_outside_output,
    repartition_small_scan,
    write_table,
)


def _languages(docs: DataFrame, _args: argparse.Namespace) -> DataFrame:
    """Learn from the documents that have a lang, and add every document's predicted language."""
    return identify_languages(docs, fit_language_tagger(docs))


def _quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add quality signals and a verdict, by cutoffs that the labels certify."""
    return evaluate_quality(
        docs,
        read_parquet(docs.sparkSession, args.labels),
        args.stratum,
        args.max_false_rejection,
    )


def _toxicity(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Learn from the labelled documents, and add every document's toxicity."""
    return score_toxicity(
        docs,
        fit_toxicity_classifier(docs, read_parquet(docs.sparkSession, args.labels)),
    )


def _near_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _suffix_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add what is left of each text without the long strings of bytes that occur twice."""
    return remove_repeated_bytes(docs, args.min_bytes).drop("kept_bytes")


def _substring_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add what is left of each text without the runs of words that an earlier document has."""
    return remove_repeated_words(docs, args.window)


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Leave out and repeat documents until their sources have the given weights."""
    return mix_sources(
        docs,
        weights_by_name(dict(args.weights)),
        args.share,
        args.max_copies,
        args.seed,
    )


def _chat(turns: DataFrame, _args: argparse.Namespace) -> DataFrame:
    """Render conversations as training text with a loss mask."""
    return format_conversations(turns)


def _encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each text by its token ids."""
    return encoding.encode(
        docs, encoding.read_vocabulary(docs.sparkSession, args.tokenizer)
    ).drop("text", "packed_ids")


def _decode(encoded: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace token ids by their tokens."""
    return encoding.decode(
        encoded, encoding.read_vocabulary(encoded.sparkSession, args.tokenizer)
    ).drop("ids")


def _search(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the embeddings with the highest inner product for each query."""
    queries = read_parquet(embeddings.sparkSession, args.queries)
    return top_inner_products(
        quantize_embeddings(queries, args.scale),
        quantize_embeddings(embeddings, args.scale),
        args.k,
    )


def _source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymill.llm", description="Spark jobs that prepare training data."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[DataFrame, argparse.Namespace], DataFrame],
        *paths: str,
        **defaults: object,
    ):
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for path in ("input", "output", *paths):
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        for name, value in defaults.items():
            added.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(value),
                default=value,
                help=f"default {value}",
            )
        return added

    command(_languages)
    command(_quality, "labels", stratum="lang", max_false_rejection=0.05)
    command(_toxicity, "labels")
    command(_near_dedup, shingle_words=3, max_distance=2)
    command(_suffix_dedup, min_bytes=200)
    command(_substring_dedup, window=13)
    mixing = command(_mix, share=1.0, max_copies=3, seed=0)
    mixing.add_argument(
        "weights", nargs="+", type=_source_weight, metavar="SOURCE=WEIGHT"
    )
    command(_chat)
    command(_encode, "tokenizer")
    command(_decode, "tokenizer")
    command(_search, "queries", k=5, scale=256)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command; a bad argument or path ends it with a short message."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    spark = build_session()
    try:
        for source in filter(
            None, (getattr(args, name, None) for name in ("input", "labels", "queries"))
        ):
            require_source_outside_output(spark, source, args.output)
        with scratch_space(spark):
            write_table(
                args.run(repartition_small_scan(read_parquet(spark, args.input)), args),
                args.output,
            )
    except ValueError as error:
        parser.error(str(error))
