"""Tests that licence match spans and similarity scores agree with a brute-force search."""

import random
import re

import pyarrow as pa
import pytest

from tendertill.llm import queries
from tendertill.llm.licence_scan import MIN_DICE, LicenceMatcher, find_licences
from tendertill.llm.licence_templates import COMMON_TEMPLATES, MIT_TEXT, Template
from tests.llm.support import (
    assert_input_preserved,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows

MATCHER = LicenceMatcher(COMMON_TEMPLATES, MIN_DICE)

LICENCE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}

ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""


def scan(text, matcher=MATCHER):
    [matches] = matcher.scan(pa.array([text]))
    return [(licence, text[start:end], dice) for licence, start, end, dice in matches]


def max_dice_score(words, template):
    template_bigrams = set(zip(template, template[1:]))
    spans = ((i, j) for j in range(len(words) + 1) for i in range(j))
    span_bigrams = (set(zip(words[i:j], words[i + 1 : j])) for i, j in spans)
    return max(
        2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
        for bigrams in span_bigrams
    )


def test_each_template_matches_only_its_own_licence():
    for licence, template_text in COMMON_TEMPLATES:
        matches = scan(f"{prose(1)}\n{template_text}\n{prose(2)}")
        assert [(matched_licence, dice) for matched_licence, _, dice in matches] == [
            (licence, 1.0)
        ]


def test_detects_licence_text_without_licence_name():
    [(licence, passage, dice)] = scan(f"{prose(1)}{ISC_TEXT}{prose(2)}")
    assert (licence, f"{passage}.", dice) == ("ISC", ISC_TEXT.strip(), 1.0)


@pytest.mark.parametrize(
    "licence", ["BSL-1.0", "CC0-1.0", "EPL-2.0", "LGPL-3.0", "MPL-2.0"]
)
def test_full_text_matches_once_despite_mentioning_other_licences(licence):
    full_text = max(
        (text for name, text in COMMON_TEMPLATES if name == licence), key=len
    )
    [(matched_licence, passage, _)] = scan(full_text.upper())
    assert matched_licence == licence and len(passage) > 1000


def test_detects_standalone_short_licence_name():
    licence_by_name = {
        "The MIT License": "MIT",
        "The ISC License": "ISC",
        "CC0 1.0": "CC0-1.0",
    }
    for name, licence in licence_by_name.items():
        assert scan(name) == [(licence, name, 1.0)]


def test_span_includes_repeated_words_at_both_ends():
    template_text = "a b c d a b c e a b c f a b c g a b c"
    matcher = LicenceMatcher([Template("T", template_text)], MIN_DICE)
    assert scan(f"x {template_text} y", matcher) == [("T", template_text, 1.0)]


def test_ignores_layout_case_and_spelling_and_uses_code_point_offsets():
    text = (
        "\N{GRINNING FACE} İ // UNDER the\n// “Apache”  Licence, v. 2.0 \N{EM DASH} so"
    )
    assert scan(text) == [
        ("Apache-2.0", "UNDER the\n// “Apache”  Licence, v. 2.0", 1.0)
    ]


def test_modified_licence_matches_only_above_similarity_threshold():
    [(licence, passage, dice)] = scan(
        f"{prose(1, 5000)} {replace_random_words(MIT_TEXT, 6, 1)} {prose(2)}"
    )
    assert (
        licence == "MIT" and MIN_DICE < dice < 0.97 and passage.startswith("Permission")
    )
    assert scan(replace_random_words(MIT_TEXT, 40, 1)) == scan(MIT_TEXT[:500]) == []
    assert scan("This work is licensed under the Foo License, version 3.") == []


def test_size_bound_pruning_has_no_false_negatives():
    rng, match_count = random.Random(1), 0
    for _ in range(300):
        template = rng.sample("abcdefghijkl", rng.randint(3, 9))
        words = [
            rng.choices([word, word, word, word, "z", "a"])[0] for word in template * 2
        ]
        matches = scan(
            " ".join(words), LicenceMatcher([Template("T", " ".join(template))], 0.7)
        )
        max_dice = max_dice_score(words, template)
        assert bool(matches) == (max_dice >= 0.7) and all(
            0.7 <= dice <= max_dice for *_, dice in matches
        )
        match_count += bool(matches)
    assert 50 < match_count < 250


def test_matches_do_not_cross_document_boundaries():
    assert (
        MATCHER.scan(pa.array(["under the", "MIT License", "", "all rights"]))
        == [[]] * 4
    )


def test_finds_exactly_the_expected_notices_in_sample_corpus(
    spark, tables, sample_texts
):
    for row in queries.licence_matches(spark, tables).collect():
        notices = re.findall("|".join(LICENCE_NOTICES), sample_texts[row.doc_id])
        assert re.findall(r"([^,:]+):\d+:\d+", row.spans) == [
            LICENCE_NOTICES[notice] for notice in notices
        ]
        assert row.licence == (LICENCE_NOTICES[notices[0]] if notices else None)


def test_edge_case_rows_have_no_matches_and_preserve_input_columns(spark):
    docs = make_edge_case_documents(spark)
    scanned = find_licences(docs)
    assert_input_preserved(docs, scanned, "licences")
    assert scanned.filter("size(licences) = 0").count() == docs.count()
    assert find_licences(make_documents(spark)).isEmpty()


def test_reports_every_occurrence_of_repeated_notice(spark):
    scanned = find_licences(
        make_documents(spark, "Released under the MIT License. " * 3000)
    )
    assert_rows(scanned.selectExpr("size(licences)"), [(3000,)])


@pytest.mark.parametrize("templates", [[], [Template("T", "word")]])
def test_rejects_templates_without_bigrams(templates):
    with pytest.raises(ValueError):
        LicenceMatcher(templates, MIN_DICE)
