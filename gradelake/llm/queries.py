"""Predefined queries over the corpus operators, each a function of ``(spark, data_dir)``.

``data_dir`` is treated as read-only and contains these Parquet tables:

* ``documents`` (doc_id, text, lang, source, n_chars)
* ``labels`` (doc_id, quality, toxic), with 0/1 labels for a subset of the documents
* ``benchmark`` (item_id, text)

The queries run over entire tables and return counts and digests instead of long texts. Where a
query can be expressed in plain SQL, ``sql/<query>.sql`` holds the DuckDB equivalent, and the tests
compare the two results.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm import language, mixing, toxicity
from gradelake.llm.corpus import held_out, with_spans
from gradelake.llm.decontamination import find_contamination
from gradelake.llm.exact_dedup import find_exact_duplicates
from gradelake.llm.license_templates import FAMILY_NAMES, TEMPLATES
from gradelake.llm.licenses import scan_licenses
from gradelake.llm.near_dedup import cluster_near_duplicates
from gradelake.llm.ngram_model import NgramModel
from gradelake.llm.substring_dedup import find_repeated_spans
from gradelake.llm.token_files import read_token_files, write_token_files
from gradelake.llm.tokenizing import load_tokenizer
from gradelake.llm.words import (
    WHITE_SPACE,
    ascii_lower,
    text_or_empty,
    remove_word_spans,
    count_words_in_spans,
    split_words,
)
from gradelake.sources.dataset import table_path
from gradelake.sources.scratch import new_workspace

logger = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

LOW_QUALITY = "low quality"
LOW_QUALITY_WEIGHT = 0.03
# Languages are weighted by their size raised to this power, which upsamples the smaller ones.
LANGUAGE_EXPONENT = 0.5
# Minimum target size of a mix as a fraction of the corpus's tokens, even if a language is scarce.
MIN_MIX_SIZE = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def get_sql_definition(name: str) -> str:
    """Return the SQL equivalent of the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return licence labels per document; ``base`` columns cover the four main family names."""
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_indices)
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        _join_distinct_sorted(base_matches["label"]).alias("base_labels"),
        _join_distinct_sorted(F.col("labels")).alias("labels"),
        "score",
    )


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domains, sampling rate and copies (max 4) from ``fit_corpus_mix``."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifier, memberships, mix = fit_corpus_mix(documents, labels, max_rate=4.0)
    posteriors = F.map_from_arrays(F.lit(classifier.classes), "posterior")
    top_domain_index = F.array_position("posterior", F.array_max("posterior")).cast(
        "int"
    )
    return memberships.rows.select(
        "doc_id",
        "tokens",
        F.element_at(F.lit(classifier.classes), top_domain_index).alias("domain"),
        F.to_json(posteriors).alias("posteriors"),
        mixing.sampling_rate(F.col("posterior"), mix).alias("rate"),
    ).withColumn("copies", mixing.sample_copy_count(F.col("rate")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and return each document's toxicity score and toxic spans."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = held_out(folds=5, fold=0)
    model = toxicity.fit_toxicity_model(documents, labels.filter(~is_held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.to_json("spans").alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and return the primary and all detected languages for each."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=4, fold=2)
    model = language.fit_language_model(documents.filter(~is_held_out))
    return language.identify_languages(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.to_json("languages").alias("languages"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case; the largest id is kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        normalise=ascii_lower,
        keep_largest_id=True,
        carry=[F.sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256")],
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words and items matched."""
    documents, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(_join_distinct_sorted(F.col("items").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new token files and return each document's offset, token count and checksum."""
    return tokenize_corpus(read_corpus_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing passages of 50+ words found in an earlier one."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_text = remove_word_spans(
        text_or_empty("document.text"), F.col("spans"), WHITE_SPACE
    )
    n_removed = count_words_in_spans(F.col("spans"))
    return (
        with_spans(documents, find_repeated_spans(documents))
        .select(
            "document.doc_id",
            "spans",
            split_words(deduplicated_text, WHITE_SPACE).alias("kept"),
        )
        .select(
            "doc_id",
            (F.size("kept") + n_removed).alias("n_words"),
            n_removed.alias("n_removed"),
            F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
        )
    )


def fit_corpus_mix(
    documents: DataFrame, labels: DataFrame, max_rate: float
) -> tuple[NgramModel, mixing.Memberships, mixing.Mix]:
    """Fit a mix that upsamples smaller languages and caps the share of low-quality text.

    A labelled document's domain is ``LOW_QUALITY`` if its quality is 0, otherwise its language.
    Low-quality text is weighted by the lesser of ``LOW_QUALITY_WEIGHT`` and its current share.

    The mix is as large as ``max_rate`` allows, up to the corpus size. A language too scarce for a
    mix of ``MIN_MIX_SIZE`` is included in full and misses its target weight, with a warning.
    """
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    labelled_docs = labels.select("doc_id", "quality").join(
        documents.select("doc_id", "lang"), "doc_id"
    )
    classifier = mixing.fit_domain_classifier(
        documents, labelled_docs.withColumn("domain", domain)
    )
    memberships = mixing.compute_memberships(documents, classifier)

    weights = compute_corpus_weights(memberships.tokens)
    mix_size = min(
        max(mixing.max_mix_size(memberships, weights, max_rate), MIN_MIX_SIZE), 1.0
    )
    return (
        classifier,
        memberships,
        mixing.fit_mix(memberships, weights, mix_size, max_rate),
    )


def compute_corpus_weights(tokens: Mapping[str, float]) -> dict[str, float]:
    """Compute the target weights for ``fit_corpus_mix`` from per-domain token counts."""
    sizes = {name: 1 + count for name, count in tokens.items()}
    low_quality_share = min(
        sizes.get(LOW_QUALITY, 0) / sum(sizes.values()), LOW_QUALITY_WEIGHT
    )
    smoothed = {
        name: size**LANGUAGE_EXPONENT
        for name, size in sizes.items()
        if name != LOW_QUALITY
    }
    weights = {
        name: (1 - low_quality_share) * size / sum(smoothed.values())
        for name, size in smoothed.items()
    }
    return weights | ({LOW_QUALITY: low_quality_share} if low_quality_share else {})


def tokenize_corpus(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files below ``spark.checkpoint.dir``, and describe each document from them.

    The tokenizer is ``TOKENIZER_FILE`` in the given folder, by default ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    output_dir = new_workspace(documents.sparkSession, "tokens")
    write_token_files(
        documents, output_dir, load_tokenizer(path, END_OF_DOCUMENT, by_word=True)
    )
    logger.info("The token files are in %s", output_dir)
    tokenized = read_token_files(output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _join_distinct_sorted(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
