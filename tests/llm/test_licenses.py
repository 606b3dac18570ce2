"""Tests for license detection, using synthetic documents."""

from __future__ import annotations

import pytest

from gradelake.llm.license_templates import NOTICES, TEMPLATES, Template
from gradelake.llm.licenses import compute_idf, build_rare_word_postings, scan_licenses
from tests.llm.support import (
    with_clashing_columns,
    documents,
    random_text,
    documents_with_ids,
)
from tests.support import collect_sorted_rows

MIT = NOTICES[0].text


def match_positions(spark, *texts, **options) -> list[list[tuple]]:
    results = sorted(scan_licenses(documents(spark, *texts), **options).collect())
    return [
        sorted((match.start, match.label) for match in row.matches) for row in results
    ]


def test_license_names_match_consecutive_whole_words(spark):
    expected = {
        "MIT-License; the mit\nLICENSE": [(0, "mit"), (3, "mit")],
        "cc cc by nc": [(1, "cc-by"), (1, "cc-by-nc")],
        "general public license": [],
        "GNU Lesser General Public License": [(0, "lgpl")],
        "submit license, mit licenses, éapache license, apache the license": [],
    }
    assert match_positions(spark, *expected) == list(expected.values())


def test_every_template_matches_itself_with_full_score(spark):
    texts = [f"one two {template.text} three" for template in TEMPLATES]
    for index, matches in collect_sorted_rows(
        scan_licenses(documents(spark, *texts)), "doc_id", "matches"
    ):
        assert (index, TEMPLATES[index].label, 2, pytest.approx(1.0)) in map(
            tuple, matches
        )


def test_fuzzy_notice_match_requires_key_phrases_and_word_order(spark):
    reworded = MIT.replace("any person", "any natural or legal person").replace(
        "associated", "its"
    )
    missing_key_phrase = MIT.replace("free of charge", "for a fee")
    interleaved = " filler ".join(MIT.split()) + " free of charge without restriction"
    results = match_positions(spark, reworded, missing_key_phrase, interleaved)
    assert [[label for _, label in matches] for matches in results] == [["mit"], [], []]


def test_templates_are_indexed_by_highest_idf_words(spark):
    template = Template("own", "the a of b the c and d e f")
    idf = compute_idf(documents(spark, "the of and", "The THE", None), [template])
    assert idf["the"] < idf["of"] < idf["a"]
    assert sorted(build_rare_word_postings([template], idf)) == list("abcdef")


def test_custom_templates_support_single_words_and_overlapping_matches(spark):
    templates = [Template("one", "WTFPL"), Template("echo", "ha ha")]
    results = match_positions(spark, "ha ha ha wtfpl", templates=templates)
    assert results == [[(0, "echo"), (1, "echo"), (3, "one")]]
    with pytest.raises(ValueError, match="key phrases"):
        Template("own", "some words", ("others",))


def test_returns_one_result_per_row_for_edge_cases(spark):
    long_text = f"{random_text(1, 100_000)} Apache License"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "cc by"),
        (4, "cc by"),
        (None, "mit license"),
    ]
    result_df = scan_licenses(with_clashing_columns(documents_with_ids(spark, rows)))
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "labels", "score") == [
        (1, 0, [], 0),
        (2, 0, [], 0),
        (3, 100_002, ["apache"], 1),
        *[(4, 2, ["cc-by"], 1)] * 2,
        (None, 2, ["mit"], 1),
    ]
