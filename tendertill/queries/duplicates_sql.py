"""Brute-force DuckDB reference SQL for the exact queries in ``duplicates`` and ``index``."""

from tendertill.queries.similarity_sql import shingles_sql

_POSTINGS = f"postings AS MATERIALIZED ({shingles_sql(5)})"

_SIMILARITY_CTES = f"""{_POSTINGS},
sized AS (SELECT *, count(*) OVER (PARTITION BY notice_id) AS size FROM postings),
alike AS MATERIALIZED (
    SELECT a.notice_id AS notice_id_a, b.notice_id AS notice_id_b,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (shingle) WHERE a.notice_id <> b.notice_id
    GROUP BY a.notice_id, b.notice_id, a.size, b.size HAVING jaccard >= 0.5
)"""

SIMILAR_PAIRS = (
    f"WITH {_SIMILARITY_CTES} SELECT * FROM alike WHERE notice_id_a < notice_id_b"
)

CLUSTERS = f"""
WITH RECURSIVE {_SIMILARITY_CTES},
reach(notice_id, other) AS (
    SELECT notice_id, notice_id FROM notices
    UNION SELECT notice_id, notice_id_b FROM reach JOIN alike ON other = notice_id_a
)
SELECT notice_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY notice_id
"""

_LATEST_FIRST = "ORDER BY published_at DESC NULLS LAST, notice_id DESC"

TENDER_REGISTER = f"""
SELECT cluster_id, any_value(notice_id {_LATEST_FIRST}) AS latest_notice_id,
       any_value(title {_LATEST_FIRST}) AS title,
       any_value(estimated_value {_LATEST_FIRST}) AS estimated_value,
       any_value(closing_date {_LATEST_FIRST}) AS closing_date,
       min(published_at) AS first_published_at, count(*) AS notices,
       count(DISTINCT portal_id) AS portals
FROM ({CLUSTERS}) JOIN notices USING (notice_id) GROUP BY cluster_id
"""

_PORTAL_SIZES = (
    "SELECT portal_id, count(*) AS portal_notices FROM notices GROUP BY portal_id"
)

PORTAL_OVERLAP = f"""
WITH {_SIMILARITY_CTES}
SELECT a.portal_id, b.portal_id AS other_portal_id, count(DISTINCT a.notice_id) AS shared_notices,
       portal_notices, shared_notices / portal_notices AS share
FROM alike JOIN notices a ON a.notice_id = notice_id_a JOIN notices b ON b.notice_id = notice_id_b
JOIN ({_PORTAL_SIZES}) sizes ON sizes.portal_id = a.portal_id
WHERE a.portal_id <> b.portal_id GROUP BY a.portal_id, b.portal_id, portal_notices
"""

PORTAL_BOILERPLATE = f"""
WITH {_POSTINGS}
SELECT portal_id, shingle, count(*) AS notices, portal_notices, count(*) / portal_notices AS share
FROM postings JOIN notices USING (notice_id) JOIN ({_PORTAL_SIZES}) USING (portal_id)
GROUP BY portal_id, shingle, portal_notices HAVING count(*) >= 5 AND share >= 0.5
"""

CORRIGENDUM_LINKS = f"""
WITH {_POSTINGS},
flagged AS (
    SELECT notice_id, published_at, coalesce(contains(lower(title), 'corrigendum'), false) AS amends
    FROM notices
),
rare AS (SELECT * FROM postings QUALIFY count(*) OVER (PARTITION BY shingle) <= 25),
distinctive AS (
    SELECT *, count(*) OVER (PARTITION BY notice_id) AS size
    FROM rare JOIN flagged USING (notice_id)
),
links AS (
    SELECT c.notice_id, o.notice_id AS original_id, count(*) / c.size AS containment
    FROM distinctive c JOIN distinctive o USING (shingle) WHERE c.amends AND NOT o.amends
    GROUP BY c.notice_id, c.size, o.notice_id, o.published_at HAVING containment >= 0.5
    QUALIFY row_number() OVER (PARTITION BY c.notice_id
        ORDER BY containment DESC, o.published_at NULLS LAST, o.notice_id) = 1
)
SELECT notice_id, original_id, containment
FROM flagged LEFT JOIN links USING (notice_id) WHERE amends
"""

INDEX_LOADS = f"""
WITH {_POSTINGS},
sizes AS (
    SELECT 48 * count(*) FILTER (published_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS early,
           48 * count(*) AS everything
    FROM notices SEMI JOIN postings USING (notice_id)
)
SELECT unnest([1, 2, 3]) AS load_no, unnest([0, early, everything]) AS rows_before,
       unnest([early, everything, everything]) AS rows_offered,
       unnest([early, everything - early, 0]) AS rows_inserted,
       unnest([early, everything, everything]) AS rows_after
FROM sizes
"""
