"""DuckDB SQL equivalents of the queries in ``similarity``.

DuckDB lacks NFKC normalization, and its regex word boundaries are ASCII-only. These queries
normalize only the compatibility characters that portals use, which is enough for the sample
tables; the tests check the full Unicode rules against Python instead.
"""

import unicodedata
from functools import reduce

from tendertill.functions.text import PORTAL_PHRASES, build_masks

_WIDE_FORMS = "".join(map(chr, [0xA0, 0xB2, 0xB3, 0x3000, *range(0xFF01, 0xFF5F)]))
_LIGATURES = [*map(chr, range(0xFB00, 0xFB05)), "\N{NUMERO SIGN}"]


def _normalize_sql_literal(characters: str) -> str:
    return unicodedata.normalize("NFKC", characters).replace("'", "''")


_CONCATENATED = "coalesce(title, '') || ' ' || coalesce(body, '')"
_NFKC_NORMALIZED = reduce(
    lambda expr, ligature: f"replace({expr}, '{ligature}', '{_normalize_sql_literal(ligature)}')",
    _LIGATURES,
    f"translate({_CONCATENATED}, '{_WIDE_FORMS}', '{_normalize_sql_literal(_WIDE_FORMS)}')",
)
_MASKED = reduce(
    lambda expr, mask: f"regexp_replace({expr}, '{mask[0]}', ' {mask[1]} ', 'g')",
    [
        (pattern.replace(r"\d", r"\p{Nd}"), placeholder)
        for pattern, placeholder in build_masks()
    ],
    f"lower({_NFKC_NORMALIZED})",
)
_CLEANED = reduce(
    lambda expr, phrase: f"replace({expr}, '{phrase}', ' ')", PORTAL_PHRASES, _MASKED
)

_WORDS = f"SELECT notice_id, regexp_extract_all({_CLEANED}, '[a-z0-9]+') AS words FROM notices"


def shingles_sql(length: int) -> str:
    """Build SQL selecting distinct ``(notice_id, shingle)`` rows for ``length``-word shingles."""
    return f"""
    SELECT DISTINCT notice_id, unnest(list_transform(
        list_zip({", ".join(f"words[{start + 1}:]" for start in range(length))}, true),
        lambda run: concat_ws(' ', {", ".join(f"run[{n + 1}]" for n in range(length))}))) AS shingle
    FROM ({_WORDS})
    """


def _jaccard_sql(column: str) -> str:
    intersection_size = f"len(list_intersect(a.{column}, b.{column}))"
    return f"coalesce({intersection_size} / (len(a.{column}) + len(b.{column}) - {intersection_size}), 0)"


_SCORES_CTES = f"""
sets AS (
    SELECT notice_id, title, s3, s5 FROM notices
    LEFT JOIN (SELECT notice_id, list(shingle) AS s3 FROM ({shingles_sql(3)}) GROUP BY ALL)
        USING (notice_id)
    LEFT JOIN (SELECT notice_id, list(shingle) AS s5 FROM ({shingles_sql(5)}) GROUP BY ALL)
        USING (notice_id)
),
scores AS (
    SELECT p.*, a.title AS title_a, b.title AS title_b,
           {_jaccard_sql("s3")} AS jaccard_3, {_jaccard_sql("s5")} AS jaccard_5
    FROM labelled_pairs p
    JOIN sets a ON a.notice_id = notice_id_a JOIN sets b ON b.notice_id = notice_id_b
),
measures AS (SELECT unnest(['jaccard_3', 'jaccard_5']) AS measure),
measured AS (
    SELECT unnest(['jaccard_3', 'jaccard_5']) AS measure, unnest([jaccard_3, jaccard_5]) AS score,
           lower(label) AS verdict, lower(label) IS NOT DISTINCT FROM 'same' AS same,
           coalesce(adjudicated_on >= DATE '2024-11-01', false) AS test
    FROM scores
)"""

NOTICES_READ_BACK = """
SELECT nullif(notice_id, '') AS notice_id, nullif(portal_id, '') AS portal_id, published_at,
       nullif(title, '') AS title, nullif(body, '') AS body, estimated_value, closing_date
FROM notices
"""

TOP_PORTALS = """
SELECT portal_id, count(*) AS notices,
       (row_number() OVER (ORDER BY count(*) DESC, portal_id NULLS LAST))::INT AS place
FROM notices GROUP BY portal_id QUALIFY place <= 15
"""

MASKED_TEXT = f"SELECT notice_id, {_MASKED} AS masked_text FROM notices"

NORMALIZED_TEXT = f"""
SELECT notice_id, coalesce(array_to_string(words, ' '), '') AS text, len(words)::INT AS word_count
FROM ({_WORDS})
"""

LABEL_COUNTS = "SELECT label, count(*) AS pairs FROM labelled_pairs GROUP BY ALL"

PAIR_SCORES = f"""
WITH {_SCORES_CTES} SELECT notice_id_a, notice_id_b, label, jaccard_3, jaccard_5 FROM scores
"""

SIMILARITY_BY_LABEL = f"""
WITH {_SCORES_CTES}
SELECT lower(label) AS label, count(*) AS pairs,
       median(jaccard_3) AS median_3, median(jaccard_5) AS median_5
FROM scores GROUP BY ALL
"""

EXAMPLE_PAIRS = f"""
WITH {_SCORES_CTES}
SELECT DISTINCT ON (lower(label))
       lower(label) AS label, notice_id_a, notice_id_b, title_a, title_b, jaccard_3, jaccard_5
FROM scores WHERE lower(label) IN ('same', 'different') ORDER BY notice_id_a, notice_id_b
"""

THRESHOLD_SWEEP = f"""
WITH {_SCORES_CTES},
trials AS (
    SELECT measure, (step / 20)::DECIMAL(3, 2) AS threshold, same, score >= step / 20 AS predicted
    FROM (SELECT measure, unnest(range(1, 21)) AS step FROM measures)
    LEFT JOIN measured USING (measure)
)
SELECT measure, threshold,
       count(*) FILTER (predicted AND same) AS true_positives,
       count(*) FILTER (predicted AND NOT same) AS false_positives,
       count(*) FILTER (NOT predicted AND same) AS false_negatives,
       count(*) FILTER (NOT predicted AND NOT same) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM trials GROUP BY measure, threshold
"""

THRESHOLD_ERRORS = f"""
SELECT measure, false_positives, false_negatives FROM ({THRESHOLD_SWEEP}) WHERE threshold = 0.5
"""


def _f1_sql(row_filter: str, threshold: str) -> str:
    true_positives = f"count(*) FILTER ({row_filter} AND same AND score >= {threshold})"
    misclassified = f"count(*) FILTER ({row_filter} AND same <> (score >= {threshold}))"
    return f"2 * {true_positives} / nullif(2 * {true_positives} + {misclassified}, 0)"


LEARNED_THRESHOLD = f"""
WITH {_SCORES_CTES},
decided AS (SELECT * FROM measured WHERE verdict IN ('same', 'different')),
candidates AS (SELECT DISTINCT measure, score AS threshold FROM decided WHERE NOT test)
SELECT measure, threshold, count(*) FILTER (NOT test) AS train_pairs,
       count(*) FILTER (test) AS test_pairs, {_f1_sql("NOT test", "threshold")} AS train_f1,
       {_f1_sql("test", "threshold")} AS test_f1, {_f1_sql("test", "0.5")} AS default_test_f1
FROM candidates JOIN decided USING (measure)
GROUP BY measure, threshold HAVING bool_or(same AND NOT test)
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY train_f1 DESC, threshold DESC) = 1
"""

LABEL_CONFLICTS = """
WITH RECURSIVE pairs AS (
    SELECT least(notice_id_a, notice_id_b) AS a, greatest(notice_id_a, notice_id_b) AS b,
           lower(label) AS verdict
    FROM labelled_pairs WHERE notice_id_a IS NOT NULL AND notice_id_b IS NOT NULL
),
links AS (SELECT unnest([a, b]) AS id, unnest([b, a]) AS other FROM pairs WHERE verdict = 'same'),
reach(start, id) AS (
    SELECT unnest([a, b]), unnest([a, b]) FROM pairs
    UNION SELECT start, other FROM reach JOIN links USING (id)
),
grouped AS (SELECT start, min(id) AS group_id, count(*) AS group_size FROM reach GROUP BY start)
SELECT a AS notice_id_a, b AS notice_id_b, count(*) AS verdicts, x.group_id, x.group_size
FROM pairs JOIN grouped x ON x.start = a JOIN grouped y ON y.start = b
WHERE verdict = 'different' AND x.group_id = y.group_id GROUP BY ALL
"""
