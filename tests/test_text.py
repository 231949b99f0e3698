"""Tests for masking, normalizing, shingling and storing notices. All texts are synthetic."""

import random

import pytest
from tendertill.functions.settings import SketchSettings
from tendertill.operators.notices import corpus
from tendertill.queries.similarity import shingle_notices
from tests import brute_force
from tests.support import assert_rows, make_table, collect_row_counts

FRAGMENTS = [
    *"REF- npas/ Tn- mc/ spc pwd- a1 Rs. INR rupee contractors".split(),
    *"cr Crores lakh may september".split(),
    *"1 12 2024 00000 , . / - /- _ é ß İ ﬁ Ｒｓ １２ ½ ₹ ४२ का ि 😀 𠀀 𐒢".split(),
    *[" "] * 12,
    *["\t", "\r\n", "\N{NO-BREAK SPACE}", "\N{COMBINING ACUTE ACCENT}", "\x1f"],
    "State Procurement Cell",
    "national procurement aggregation service",
]


def make_notices(spark, texts):
    rows = (
        {"notice_id": str(n), "title": title, "body": body}
        for n, (title, body) in enumerate(texts)
    )
    return make_table(spark, "notices", *rows)


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(3)
    bodies = (
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(3000)
    )
    return [(None, None), ("one two", "three four"), *((None, body) for body in bodies)]


def test_masks_replace_matches_and_ignore_near_misses(spark):
    cases = {
        "NPAS/24-7a xnpas/24": "REFNUM xnpas/24",
        "spc-1/b spc 1": "REFNUM spc 1",
        "PWD/Div-3/9 pwd_3": "REFNUM pwd_3",
        "mc-77 emc-77": "REFNUM emc-77",
        "TN/5 tn/": "REFNUM tn/",
        "Ref-x. refx-1": "REFNUM . refx-1",
        "Rs. 1,20,000.50/- INR5 rupees 9 rs. x": "MONEY MONEY MONEY rs. x",
        "2.5 cr 3crores 1 lakh 4 crates": "MONEY MONEY MONEY 4 crates",
        "3-2-24; 03.02.2024; 3/2/4": "DATE ; DATE ; 3/2/4",
        "2024/2/03; 2024-02": "DATE ; 2024-02",
        "3 February 2024; 3 of 2024": "DATE ; 3 of 2024",
        "Feb 3, 2024; may 30 24; on 3, 2024": "DATE ; DATE ; on 3, 2024",
    }
    masked_rows = corpus.mask_notices(
        make_notices(spark, [(None, text) for text in cases])
    ).collect()
    actual = [
        " ".join(text.split())
        for _, text in sorted(masked_rows, key=lambda row: int(row[0]))
    ]
    assert actual == list(cases.values())


def test_portal_variants_normalize_to_same_text(spark):
    texts = [
        ("Road ﬁx", "No. NPAS/24/7, worth Rs. 1,20,000/- by 03-02-2024."),
        (
            "ROAD FIX",
            "State Procurement Cell no. ref-9 worth 1.2 lakh by Feb 3, ２０２４",
        ),
        ("contractors,", "10 pipes 200"),
    ]
    assert_rows(
        corpus.normalize(make_notices(spark, texts)),
        [
            ("0", "road fix no worth by", 5),
            ("1", "road fix no worth by", 5),
            ("2", "contracto", 1),
        ],
    )


def test_masks_follow_python_unicode_rules(spark, jumbles):
    actual = dict(corpus.mask_notices(make_notices(spark, jumbles)).collect())
    for n, (title, body) in enumerate(jumbles):
        assert actual[str(n)] == brute_force.mask_text(title, body)


@pytest.mark.parametrize("length", [1, 3, 5])
def test_shingle_hashing_preserves_set_cardinality_and_overlap(spark, jumbles, length):
    texts = [*jumbles[:300], (None, " ".join(f"w{n % 30_000}" for n in range(50_000)))]
    settings = SketchSettings(shingle_words=length)
    hashes_by_id = dict(
        corpus.shingle_sets(make_notices(spark, texts), settings=settings).collect()
    )
    expected_shingles = [
        brute_force.shingles(title, body, length) for title, body in texts
    ]
    assert [len(hashes_by_id[str(n)]) for n in range(len(texts))] == list(
        map(len, expected_shingles)
    )
    assert len(set().union(*hashes_by_id.values())) == len(
        set().union(*expected_shingles)
    )
    assert all(hashes == sorted(set(hashes)) for hashes in hashes_by_id.values())


def test_signature_depends_only_on_shingle_set(spark):
    texts = [
        ("a b c d e a b c d", None),
        (None, None),
        ("C D E", "a b c d e a b"),
        ("a b c d", ""),
    ]
    single_batch_df = corpus.signatures(make_notices(spark, texts).coalesce(1))
    rows_by_id = {row.notice_id: row for row in single_batch_df.collect()}
    standalone_row = corpus.signatures(make_notices(spark, texts[:1])).first()
    assert (
        rows_by_id["0"] == standalone_row and rows_by_id["2"][1:] == standalone_row[1:]
    )
    assert standalone_row.shingle_count == 5 and len(standalone_row.signature) == 384
    assert rows_by_id["1"][1:] == rows_by_id["3"][1:] == (0, None)


def test_sample_shingles_match_reference_without_hash_collisions(
    spark, tables, sample_sets
):
    row_counts = collect_row_counts(shingle_notices(spark, tables))
    expected = [
        (notice_id, shingle)
        for notice_id, shingle_set in sample_sets.items()
        for shingle in shingle_set
    ]
    assert sorted(row[:2] for row in row_counts.elements()) == sorted(expected)
    _, shingles, hashes = zip(*row_counts)
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))
