"""Test trained models on held-out data and the handling of invalid pairs in studies."""

import random

import pytest
from tendertill.operators.notices import boilerplate
from tendertill.plans import studies
from tendertill.queries.similarity import learn_pair_classifier
from tests.brute_force import jaccard
from tests.support import assert_rows, make_table


def test_flags_shared_terms_as_boilerplate_but_not_repeatedly_amended_tender(spark):
    rng = random.Random(8)

    def generate_text(num_words):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))

    terms = generate_text(30)
    tender = generate_text(40)
    notices = make_table(
        spark,
        "notices",
        *(
            {
                "notice_id": f"S{n}",
                "title": generate_text(6),
                "body": f"{terms} {generate_text(9)}",
            }
            for n in range(30)
        ),
        *(
            {"notice_id": f"A{n}", "title": f"amendment a{n}", "body": tender}
            for n in range(30)
        ),
        {"notice_id": "echo", "body": " ".join([generate_text(20)] * 40)},
    )
    labelled_pairs = (
        {
            "notice_id_a": f"{prefix}{n}",
            "notice_id_b": f"{prefix}{n + 1}",
            "label": label,
        }
        for prefix, label in (("S", "different"), ("A", "same"))
        for n in range(12)
    )
    phrases = boilerplate.learn_phrases(
        notices, make_table(spark, "labelled_pairs", *labelled_pairs)
    )
    assert_rows(
        phrases.select("phrase", "notices", "strip"),
        [(terms, 30, True), (tender, 30, False)],
    )
