"""Scanning documents for licence names and notices, with built-in functions only.

Each template is indexed by its rarest words in the corpus, with their positions in the template.
Wherever a document has such a word, each of its postings votes for the place at which its template
would start. Places on which postings agree are verified: all key phrases must be there, and enough
of the template's words, weighted by their inverse document frequency (IDF).

One pass counts the document frequencies and a second one matches. No text is shuffled.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.license_templates import TEMPLATES, Template
from gradelake.llm.words import evaluate_once, normalised_words, text_or_empty

INDEXED_WORDS = 6
MIN_MATCHING_POSTINGS = 2
MIN_SCORE = 0.7

POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
RULES_SCHEMA = (
    "array<struct<label: string, length: int, slack: int, votes: int, required: array<string>, "
    "terms: array<struct<word: string, idf: double>>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``(doc_id, n_words, matches, labels, score)`` for every row, whatever its id.

    A match has its ``template`` (an index into ``templates``), ``label``, ``start`` (in words from
    0) and ``score``, the weighted share of the template's words that are present. Every place
    counts, also where templates overlap. ``labels`` are distinct and sorted, and ``score`` is the
    best match's. A text without matches, such as a null one, has no labels and score 0.
    """
    idf = compute_idf(documents, templates)
    postings = build_rare_word_postings(templates, idf)
    rules = _typed_literal(
        [_build_rule(template, idf) for template in templates], RULES_SCHEMA
    )

    def scan(words: Column) -> Column:
        places = evaluate_once(
            _collect_votes(words, postings),
            lambda votes: _select_candidates(votes, rules),
        )
        checked = F.transform(
            places, lambda place: _verify_candidate(words, place, rules)
        )
        matches = F.filter(checked, lambda match: match["score"] >= min_score)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            evaluate_once(
                matches, lambda found: _deduplicate_matches(found, rules)
            ).alias("matches"),
        )

    scanned = F.inline(F.array(evaluate_once(normalised_words(text_or_empty()), scan)))
    return documents.select("doc_id", scanned).withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
        }
    )


def compute_idf(
    documents: DataFrame, templates: Sequence[Template]
) -> dict[str, float]:
    """The smoothed IDF of each word of the templates, counted over all documents."""
    vocabulary = sorted({word for template in templates for word in template.words})
    used = F.filter(
        normalised_words(text_or_empty()), lambda word: word.isin(vocabulary)
    )
    # Every document also has the empty word, which therefore counts the documents.
    present = F.explode(F.array_append(F.array_distinct(used), "")).alias("word")
    counts = dict(documents.select(present).groupBy("word").count().collect())
    total = counts.get("", 0)
    return {
        word: 1 + math.log((1 + total) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def build_rare_word_postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[dict[str, int]]]:
    """For each template's ``INDEXED_WORDS`` rarest words: their templates and offsets."""
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        by_rarity = sorted(enumerate(template.words), key=lambda entry: -idf[entry[1]])
        for offset, word in by_rarity[:INDEXED_WORDS]:
            postings[word].append({"template": number, "offset": offset})
    return dict(postings)


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _build_rule(template: Template, idf: Mapping[str, float]) -> dict[str, object]:
    return {
        "label": template.label,
        "length": len(template.words),
        "slack": template.slack,
        "votes": min(MIN_MATCHING_POSTINGS, len(template.words)),
        "required": [f" {phrase} " for phrase in template.required],
        "terms": [
            {"word": word, "idf": idf[word]} for word in sorted(set(template.words))
        ],
    }


def _collect_votes(words: Column, postings: Mapping[str, list]) -> Column:
    """The sorted ``(template, start)`` that the postings of the document's rare words imply."""
    index = _typed_literal(postings, POSTINGS_SCHEMA)

    def implied(word: Column, position: Column) -> Column:
        def vote(posting: Column) -> Column:
            start = position - posting["offset"]
            return F.struct(posting["template"].alias("template"), start.alias("start"))

        return F.when(word.isin(list(postings)), F.transform(index[word], vote))

    return F.sort_array(F.flatten(F.filter(F.transform(words, implied), F.isnotnull)))


def _select_candidates(votes: Column, rules: Column) -> Column:
    """The places with enough votes. Equal votes are neighbours, and the first stands for all."""

    def carried(vote: Column, index: Column) -> Column:
        last_needed = F.get(votes, index + rules[vote["template"]]["votes"] - 1)
        return vote.eqNullSafe(last_needed) & ~vote.eqNullSafe(F.get(votes, index - 1))

    return F.filter(votes, carried)


def _verify_candidate(words: Column, place: Column, rules: Column) -> Column:
    """The match at this place, with a null score if a key phrase is missing."""
    rule = rules[place["template"]]
    low = F.greatest(place["start"] - rule["slack"], F.lit(0))
    high = place["start"] + rule["length"] + rule["slack"]

    def weight(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term["idf"])

    def score(region: Column) -> Column:
        spelled = F.concat(F.lit(" "), F.array_join(region, " "), F.lit(" "))
        present = F.filter(
            rule["terms"], lambda term: F.array_contains(region, term["word"])
        )
        complete = F.forall(
            rule["required"], lambda phrase: F.contains(spelled, phrase)
        )
        return F.when(complete, weight(present) / weight(rule["terms"]))

    return F.struct(
        place["template"].alias("template"),
        rule["label"].alias("label"),
        F.greatest(place["start"], F.lit(0)).alias("start"),
        evaluate_once(F.slice(words, low + 1, high - low), score).alias("score"),
    )


def _deduplicate_matches(matches: Column, rules: Column) -> Column:
    """Words before and after an insertion vote for different starts of what is one notice."""

    def is_new(match: Column, index: Column) -> Column:
        before = F.get(matches, index - 1)
        near = match["start"] - before["start"] <= rules[match["template"]]["slack"]
        return ~F.coalesce(
            (before["template"] == match["template"]) & near, F.lit(False)
        )

    return F.filter(matches, is_new)
