"""Toxic span detection and document-level toxicity scoring.

A conditional random field (``crf``) predicts each word's probability of being in a toxic span.
It is trained on span-annotated texts. When only document-level labels are available,
``infer_spans_from_labels`` first annotates the words that explain those labels.

Scoring takes a single pass over the texts and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm import crf
from gradelake.llm.corpus import intermediate_tables, sample_labelled_documents
from gradelake.llm.packed_text import (
    Words,
    lengths_to_offsets,
    iter_chunks,
    make_list_array,
    map_texts,
    make_struct_array,
)
from gradelake.llm.words import PUNCTUATION, text_or_empty, split_words

MAX_TRAINING_DOCUMENTS = 10_000
# Score a document on its few most toxic words, so that length alone never makes it toxic.
TOP_K_WORDS = 3

# A cue is a word or stem that is at least this many times as frequent in toxic documents as in
# clean ones, with a statistically significant log-likelihood ratio (its evidence).
MIN_CUE_RATIO = 10.0
MIN_CUE_EVIDENCE = 6.0
MAX_CUES = 1_000_000
# A document's label is attributed to cues with at least this fraction of its top cue's evidence.
MIN_ATTRIBUTION_SHARE = 0.5


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> np.ndarray:
    """Train a model on ``labels`` ``(doc_id, toxic)``, where 1 or true means toxic.

    Samples at most ``max_documents`` labelled documents, half of them toxic if there are enough.
    Null labels are skipped. If either class is missing, the model predicts nothing as toxic.
    """
    boolean_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic")
    )
    with intermediate_tables(documents.sparkSession) as store:
        sample = sample_labelled_documents(
            documents, boolean_labels, "toxic", max_documents
        )
        examples = store(sample.withColumn("text", F.make_valid_utf8("text")))
        return crf.fit_crf(store(infer_spans_from_labels(examples)))


def predict_toxicity(text: Column, model: np.ndarray) -> Column:
    """Return a struct column with the toxicity ``score`` and toxic ``spans`` of ``text``.

    ``spans`` are the runs of words with a toxic probability of at least 0.5, as zero-based,
    end-exclusive character offsets. ``score`` is the probability that any of the ``TOP_K_WORDS``
    highest-scoring words is toxic. A text with no words scores 0.
    """
    return map_texts(
        partial(_score_batch, model), f"score double, spans {crf.SPANS_SCHEMA}", text
    )


def score_toxicity(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and the ``predict_toxicity`` fields for every row, regardless of its id."""
    prediction = predict_toxicity(text_or_empty(), model).alias("found")
    return documents.select("doc_id", prediction).select("doc_id", "found.*")


def infer_spans_from_labels(examples: DataFrame) -> DataFrame:
    """Convert ``(text, label)`` rows with a boolean label into ``(text, spans)`` rows.

    Clean texts have no spans. In toxic texts, words that match a cue are tagged. A cue is used only
    if some document's label is attributed to it, which avoids tagging harmless rare words in a
    heavily duplicated toxic text.
    """
    toxic_texts = examples.filter("label").select("text")
    candidates = _find_candidate_cues(examples)
    attributed_cues = toxic_texts.mapInArrow(
        partial(_attribute_to_cues, candidates), "cue bigint"
    )
    cues = attributed_cues.distinct().toArrow()["cue"].combine_chunks()
    cue_spans = map_texts(
        partial(_mark_cue_spans, cues), crf.SPANS_SCHEMA, F.col("text")
    )
    return examples.select("text", F.when(F.col("label"), cue_spans).alias("spans"))


def _find_candidate_cues(examples: DataFrame) -> pa.Table:
    """Return ``(cue, evidence)`` for features that are overrepresented in toxic documents."""
    n_distinct_words = F.size(
        F.array_distinct(split_words(F.lower("text"), PUNCTUATION))
    )
    totals_by_label = dict(
        examples.groupBy("label").agg(F.sum(n_distinct_words)).collect()
    )
    total_toxic = totals_by_label.get(True, 0)
    total_clean = totals_by_label.get(False, 0)
    if not (total_toxic and total_clean):
        return pa.schema({"cue": pa.int64(), "evidence": pa.float64()}).empty_table()

    n_toxic, n_clean = F.col("toxic"), F.col("clean")

    def log_likelihood_term(observed: Column, class_total: int) -> Column:
        expected = (n_toxic + n_clean) * class_total / (total_toxic + total_clean)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    evidence = log_likelihood_term(n_toxic, total_toxic) + log_likelihood_term(
        n_clean, total_clean
    )
    return (
        examples.mapInArrow(
            _count_features_by_label, "cue bigint, toxic bigint, clean bigint"
        )
        .groupBy("cue")
        .agg(F.sum(n_toxic).alias("toxic"), F.sum(n_clean).alias("clean"))
        .filter(n_toxic / total_toxic >= MIN_CUE_RATIO * n_clean / total_clean)
        .select("cue", evidence.alias("evidence"))
        .filter(F.col("evidence") >= MIN_CUE_EVIDENCE)
        .orderBy(F.desc("evidence"), "cue")
        .limit(MAX_CUES)
        .toArrow()
    )


def _count_features_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield toxic and clean feature counts for each chunk, counting each word once per text."""
    for batch in iter_chunks(batches):
        words = crf.tokenize_words(batch["text"])
        features = _extract_cues(words)
        text_index = np.repeat(np.arange(len(batch)), words.counts)
        _, first = np.unique(features[0] + text_index, return_index=True)
        is_toxic = np.tile(np.asarray(batch["label"])[text_index[first]], len(features))
        cues = pc.dictionary_encode(features[:, first].ravel())
        index, n_cues = cues.indices.to_numpy(), len(cues.dictionary)
        n_toxic, n_clean = (
            np.bincount(index[mask], minlength=n_cues) for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"cue": cues.dictionary, "toxic": n_toxic, "clean": n_clean}
        )


def _attribute_to_cues(
    candidates: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    evidence_by_index = np.append(candidates["evidence"], 0.0)
    for batch in iter_chunks(batches):
        words = crf.tokenize_words(batch["text"])
        cues = _extract_cues(words)
        index = pc.index_in(cues.ravel(), candidates["cue"]).fill_null(-1).to_numpy()
        evidence = evidence_by_index[index].reshape(cues.shape)
        word_max = evidence.max(axis=0)
        text_index = np.repeat(np.arange(len(batch)), words.counts)
        text_max = np.zeros(len(batch))
        np.maximum.at(text_max, text_index, word_max)
        attributed = np.flatnonzero(
            (word_max > 0) & (word_max >= MIN_ATTRIBUTION_SHARE * text_max[text_index])
        )
        top_features = evidence[:, attributed].argmax(axis=0)
        yield pa.record_batch({"cue": np.unique(cues[top_features, attributed])})


def _extract_cues(words: Words) -> np.ndarray:
    return crf.extract_word_features(words).view(np.int64)


def _mark_cue_spans(cues: pa.Array, texts: pa.Array) -> pa.Array:
    words = crf.tokenize_words(texts)
    features = _extract_cues(words)
    is_cue = np.asarray(pc.is_in(features.ravel(), cues), bool).reshape(features.shape)
    return _tags_to_spans(words, is_cue.any(axis=0))


def _score_batch(model: np.ndarray, texts: pa.Array) -> pa.Array:
    words = crf.tokenize_words(texts)
    toxic_probs = crf.predict_inside_probabilities(model, words)
    scores = [
        1 - np.prod(1 - np.sort(text_probs)[-TOP_K_WORDS:])
        for text_probs in np.split(toxic_probs, lengths_to_offsets(words.counts)[1:-1])
    ]
    return make_struct_array(
        score=np.array(scores), spans=_tags_to_spans(words, toxic_probs >= 0.5)
    )


def _tags_to_spans(words: Words, is_tagged: np.ndarray) -> pa.Array:
    """Return the character ranges of consecutive tagged words in each text."""
    tagged = np.flatnonzero(is_tagged)
    text_index = np.searchsorted(lengths_to_offsets(words.counts), tagged, "right") - 1
    # Adding the text index creates a gap between texts, so that spans never cross a text boundary.
    is_boundary = np.diff(tagged + text_index, prepend=-2, append=-2) != 1
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    ranges = make_struct_array(
        start=words.character_offsets(words.starts[tagged[is_start]]),
        end=words.character_offsets(words.ends[tagged[is_end]]),
    )
    return make_list_array(
        np.bincount(text_index[is_start], minlength=len(words.counts)), ranges
    )
