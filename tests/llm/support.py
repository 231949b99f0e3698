"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tendertill.llm.corpus import SCHEMAS
from tendertill.runtime import create_local_dataframe

_SYLLABLES = "an ar be da el en fo ge hi in ko la me no or pa ri sa te un".split()

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = """
    row key size rank range turn counts score secrets licences shard slot kept rule node bands
    text_hash copies target draw label pool start length n_words guess lang_pred
""".split()


def prose(seed, length=80):
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )


def replace_random_words(text, num_edits, seed):
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE",
    "no\N{NO-BREAK SPACE}break a\x00b \x1c \N{GRINNING FACE}"
    + " İstanbul ΟΔΟΣ 漢字 e\N{COMBINING ACUTE ACCENT}",
    "a a a a a a a a",
    "line\nline\n \n \nline\r\nline",
    "x" * 70_000,
    prose("long", 60_000),
]


def make_documents(spark, *rows):
    """Build a documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples.

    Plain texts use their zero-based position as their ID.
    """
    rows_with_ids = (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    )
    rows_with_defaults = (
        (*row, *("en", "web")[len(row) - 2 :]) for row in rows_with_ids
    )
    records = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return create_local_dataframe(spark, records, SCHEMAS["documents"])


def make_edge_case_documents(spark):
    """Build a documents DataFrame of edge cases.

    Covers unusual texts, nulls in each column, duplicate rows and IDs, and colliding column names.
    """
    rows = [*EDGE_CASE_TEXTS, (None, prose(1), None, None), (None, None, None, None)]
    rows += [(50, prose(2))] * 3 + [
        (50, prose(3)),
        (-(2**63), prose(4)),
        (2**63 - 1, prose(4)),
    ]
    extra_columns = {
        name: F.lit("mine") for name in (*COLLIDING_COLUMN_NAMES, "a.b", "`odd` name")
    }
    return make_documents(spark, *rows).withColumns(
        extra_columns | {"tags": F.create_map(F.lit(1), "lang")}
    )


def make_labels(spark, *rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def assert_input_preserved(input_df, result_df, *output_columns):
    """Assert that all input rows and columns are preserved, apart from ``output_columns``."""
    preserved_columns = [
        f"`{name.replace('`', '``')}`"
        for name in input_df.drop(*output_columns).columns
    ]
    assert sorted(result_df.columns) == sorted({*input_df.columns, *output_columns})
    assert sorted(map(str, result_df.select(preserved_columns).collect())) == sorted(
        map(str, input_df.select(preserved_columns).collect())
    )
