"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a directory of tables as described
in ``gradelake.llm.queries``. Every stage except the last returns the filtered documents with their
columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelake.llm import decontamination, language, mixing, near_dedup
from gradelake.llm.corpus import intermediate_tables
from gradelake.llm.queries import read_corpus_table, fit_corpus_mix, tokenize_corpus
from gradelake.sources.scratch import materialize

# Disable upsampling, which would reintroduce duplicates after deduplication.
MIX_MAX_RATE = 1.0


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no dominant language known to the model."""
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample low-quality text and high-resource languages just enough to meet their weights."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    classifier, _, mix = fit_corpus_mix(docs, labels, MIX_MAX_RATE)
    return mixing.resample(docs, classifier, mix)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return tokenize_corpus(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("domain_mixing", mix_domains),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *filter_stages, (_, output_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with intermediate_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(output_stage(spark, docs, sf_dir))
