"""CLI for the corpus processing jobs. Each reads a Parquet table and writes to a new directory."""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gradelake.llm import (
    decontamination,
    language,
    mixing,
    near_dedup,
    substring_dedup,
    toxicity,
)
from gradelake.llm.chat import format_conversations, format_segments
from gradelake.llm.exact_dedup import drop_exact_duplicates
from gradelake.llm.licenses import scan_licenses
from gradelake.llm.token_files import write_token_files
from gradelake.llm.tokenizing import load_tokenizer
from gradelake.session import build_session
from gradelake.sources.paths import SharedPath

# A job returns the DataFrame to write, or None if it writes its own output.
Job = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    result = options.job(
        build_session(options.master).read.parquet(options.input), options
    )
    if result is not None:
        result.write.parquet(options.output)


def _licenses(documents: DataFrame, options: Namespace) -> DataFrame:
    """Report the licence names and notices in each document."""
    return scan_licenses(documents)


def _toxicity(documents: DataFrame, options: Namespace) -> DataFrame:
    """Report each document's toxicity score and toxic spans."""
    labels = documents.sparkSession.read.parquet(options.labels)
    return toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )


def _languages(documents: DataFrame, options: Namespace) -> DataFrame:
    """Filter documents by primary language, using a model trained on those with a lang label."""
    model = language.fit_language_model(documents)
    return language.filter_by_language(
        documents, model, options.min_score, options.keep
    )


def _dedup(documents: DataFrame, options: Namespace) -> DataFrame:
    """Remove exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(documents)


def _near_dedup(documents: DataFrame, options: Namespace) -> DataFrame:
    """Remove near duplicates, keeping one document per cluster."""
    return near_dedup.drop_near_duplicates(
        documents, near_dedup.SimilarityConfig(options.threshold)
    )


def _cut_repeats(documents: DataFrame, options: Namespace) -> DataFrame:
    """Remove passages that also appear in an earlier document."""
    return substring_dedup.cut_repeats(documents, options.min_words)


def _decontaminate(documents: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents that contain benchmark text, or remove only the matching spans."""
    clean = (
        decontamination.cut_contamination
        if options.cut
        else decontamination.drop_contaminated
    )
    return clean(
        documents,
        documents.sparkSession.read.parquet(options.benchmark),
        options.window,
    )


def _mix(documents: DataFrame, options: Namespace) -> DataFrame:
    """Resample documents to match the target domain weights."""
    labels = documents.sparkSession.read.parquet(options.labels)
    classifier = mixing.fit_domain_classifier(documents, labels)
    memberships = mixing.compute_memberships(documents, classifier)
    mix = mixing.fit_mix(memberships, options.weights, options.size, options.max_rate)
    return mixing.resample(documents, classifier, mix)


def _chat(turns: DataFrame, options: Namespace) -> DataFrame:
    """Render conversations as training text with a loss mask."""
    if options.segment_turns is None:
        return format_conversations(turns)
    return format_segments(turns, options.segment_turns)


def _tokenize(documents: DataFrame, options: Namespace) -> None:
    """Write the documents' token ids as flat binary files."""
    tokenizer = load_tokenizer(options.tokenizer, options.end_id, options.by_word)
    write_token_files(
        documents, SharedPath(documents.sparkSession, options.output), tokenizer
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m gradelake.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit provides one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        subparser.set_defaults(job=job)
        return subparser

    add_command("licenses", _licenses)
    add_command("toxicity", _toxicity).add_argument(
        "labels", help="table of doc_id and toxic"
    )
    add_command("dedup", _dedup)

    chat_parser = add_command("chat", _chat)
    chat_parser.add_argument(
        "--segment-turns", type=int, help="cut conversations after this many turns"
    )

    languages_parser = add_command("languages", _languages)
    languages_parser.add_argument("--min-score", type=float, default=language.MIN_SCORE)
    languages_parser.add_argument(
        "--keep", nargs="+", metavar="LANG", help="by default all"
    )

    near_dedup_parser = add_command("near-dedup", _near_dedup)
    near_dedup_parser.add_argument(
        "--threshold", type=float, default=near_dedup.DEFAULT_SIMILARITY.threshold
    )

    cut_repeats_parser = add_command("cut-repeats", _cut_repeats)
    cut_repeats_parser.add_argument(
        "--min-words", type=int, default=substring_dedup.MIN_WORDS
    )

    decontaminate_parser = add_command("decontaminate", _decontaminate)
    decontaminate_parser.add_argument("benchmark", help="table of item_id and text")
    decontaminate_parser.add_argument(
        "--window", type=int, default=decontamination.WINDOW
    )
    decontaminate_parser.add_argument(
        "--cut", action="store_true", help="keep the rest of such documents"
    )

    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument("labels", help="table of doc_id and domain")
    mix_parser.add_argument(
        "weights", type=json.loads, help='as JSON, such as {"books": 2, "web": 1}'
    )
    mix_parser.add_argument(
        "--size", type=float, default=1.0, help="as a share of the corpus's tokens"
    )
    mix_parser.add_argument(
        "--max-rate", type=float, default=4.0, help="most copies of a document"
    )

    tokenize_parser = add_command("tokenize", _tokenize)
    tokenize_parser.add_argument("tokenizer", help="a tokenizer.json file")
    tokenize_parser.add_argument(
        "end_id", type=int, help="the id that ends each document"
    )
    tokenize_parser.add_argument(
        "--by-word", action="store_true", help="for those that drop white space"
    )
    return parser
