"""DuckDB SQL equivalents of the queries in ``warehouse``."""

from tendertill.queries.ingest_sql import LINE_REVENUE, MERGED_LINES

PRODUCT_POINT_IN_TIME_JOIN = """products p ON p.product_code = l.product_code
    AND l.business_date BETWEEN p.valid_from AND p.valid_to"""
YEAR_AND_MONTH = "year(business_date)::INT AS year, month(business_date)::INT AS month"

_PRICE_POINT_IN_TIME_JOIN = """price_revisions r ON r.product_sk = p.product_sk
    AND business_date BETWEEN r.effective_from AND r.effective_to"""


def _categorized_lines_sql(lines_table: str) -> str:
    return f"""
    SELECT store_id, category_name, dayname(business_date) AS day_of_week,
           month(business_date)::INT AS month_number, {LINE_REVENUE} AS revenue
    FROM {lines_table} l JOIN {PRODUCT_POINT_IN_TIME_JOIN} JOIN product_categories USING (category_id)
    WHERE year(business_date) = 2024
    """


FACT_SALES = f"""
SELECT store_id, strftime(business_date, '%Y%m%d')::INT AS date_sk, product_sk, l.product_code,
       bill_no, line_no, qty, unit_price, ({LINE_REVENUE})::DECIMAL(25, 5) AS revenue_amount,
       line_type, business_date
FROM lake_lines l LEFT JOIN {PRODUCT_POINT_IN_TIME_JOIN}
WHERE year(business_date) = 2024
"""

TABLE_COUNTS = f"""
SELECT (SELECT count(*) FROM stores) AS stores,
       (SELECT count(*) FROM product_categories) AS categories,
       (SELECT count(*) FROM products) AS products,
       (SELECT count(*) FROM lake_lines WHERE year(business_date) = 2024) AS lake_rows,
       count(*) AS fact_rows, count(*) - count(product_sk) AS rows_without_product
FROM ({FACT_SALES})
"""

LINE_TYPE_COUNTS = (
    f"SELECT line_type, count(*) AS row_count FROM ({FACT_SALES}) GROUP BY ALL"
)

DASHBOARD = f"""
SELECT * EXCLUDE (revenue), round(sum(revenue), 2) AS revenue
FROM ({_categorized_lines_sql("lake_lines")}) GROUP BY ALL
"""

DASHBOARD_CUBE = f"""
SELECT grouping(store_id, category_name, day_of_week, month_number)::INT AS rolled_up,
       store_id, category_name, day_of_week, month_number, round(sum(revenue), 2) AS revenue
FROM ({_categorized_lines_sql("lake_lines")})
GROUP BY CUBE (store_id, category_name, day_of_week, month_number)
HAVING count(*) > 0
"""

REFRESHED_DASHBOARD = f"""
WITH merged AS ({MERGED_LINES}),
gains AS (
    SELECT store_id, month AS month_number, bool_or(added) AS refreshed
    FROM merged WHERE year = 2024 GROUP BY ALL
)
SELECT store_id, category_name, day_of_week, month_number, round(sum(revenue), 2) AS revenue,
       refreshed
FROM ({_categorized_lines_sql("merged")}) JOIN gains USING (store_id, month_number)
GROUP BY ALL
"""

CATEGORY_REVENUE = f"""
SELECT store_id, {YEAR_AND_MONTH}, category_name, round(sum({LINE_REVENUE}), 2) AS revenue
FROM lake_lines l JOIN {PRODUCT_POINT_IN_TIME_JOIN} JOIN product_categories USING (category_id)
GROUP BY ALL
"""

HISTORICAL_PRICES = f"""
SELECT store_id, bill_no, line_no, l.product_code, business_date, p.product_sk, product_name,
       selling_price AS historical_price, effective_from, effective_to
FROM lake_lines l JOIN {PRODUCT_POINT_IN_TIME_JOIN} JOIN {_PRICE_POINT_IN_TIME_JOIN}
"""

HISTORICAL_REVENUE = f"""
SELECT {YEAR_AND_MONTH},
       round(sum({LINE_REVENUE.replace("unit_price", "selling_price")}), 2) AS historical_revenue
FROM lake_lines l JOIN {PRODUCT_POINT_IN_TIME_JOIN} JOIN {_PRICE_POINT_IN_TIME_JOIN}
GROUP BY ALL
"""

PRICE_VARIANCE = f"""
WITH sales AS (
    SELECT *, row_number() OVER () AS sale_id FROM lake_lines
    WHERE line_type = 'SALE' AND qty IS NOT NULL AND unit_price IS NOT NULL
),
resolved AS (
    SELECT l.*, product_sk FROM sales l JOIN {PRODUCT_POINT_IN_TIME_JOIN}
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY valid_from DESC, product_sk DESC) = 1
),
priced AS (
    SELECT p.*, selling_price, mrp FROM resolved p JOIN {_PRICE_POINT_IN_TIME_JOIN}
    QUALIFY row_number() OVER (
        PARTITION BY sale_id ORDER BY effective_from DESC, revision_id DESC) = 1
)
SELECT store_id, {YEAR_AND_MONTH}, count(*) AS priced_lines,
       count(*) FILTER (unit_price < selling_price) AS lines_under,
       count(*) FILTER (unit_price > selling_price) AS lines_over,
       count(*) FILTER (unit_price > mrp) AS lines_above_mrp,
       round(sum(qty::DECIMAL(24, 3) * (unit_price - selling_price)), 2) AS price_variance
FROM priced GROUP BY ALL
"""

SALES_REPORTS = f"""
SELECT report, position, nullif(store_id, '') AS store_id, year, month,
       nullif(category_name, '') AS category_name, day_of_week,
       nullif(line_type, '') AS line_type, revenue, row_count
FROM (
    SELECT 'dashboard' AS report, *, month_number AS month, row_number() OVER (
        ORDER BY month_number, store_id, category_name, day_of_week) AS position
    FROM ({DASHBOARD})
    UNION ALL BY NAME
    SELECT 'category_revenue' AS report, *, row_number() OVER (
        ORDER BY store_id, year, month, revenue DESC, category_name) AS position
    FROM ({CATEGORY_REVENUE})
    UNION ALL BY NAME
    SELECT 'line_types' AS report, *, row_number() OVER (ORDER BY line_type) AS position
    FROM ({LINE_TYPE_COUNTS})
)
"""

PRICE_TIMELINE = """
WITH turning_points AS (
    SELECT product_code, unnest([valid_from, valid_to + 1]) AS day FROM products
    UNION
    SELECT product_code, unnest([effective_from, effective_to + 1])
    FROM price_revisions JOIN products USING (product_sk)
),
states AS (
    SELECT t.product_code, day, p.product_sk, revision_id, selling_price, mrp
    FROM turning_points t
    LEFT JOIN products p ON p.product_code = t.product_code AND day BETWEEN valid_from AND valid_to
    LEFT JOIN price_revisions r
        ON r.product_sk = p.product_sk AND day BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (
        PARTITION BY t.product_code, day
        ORDER BY valid_from DESC, p.product_sk DESC, effective_from DESC, revision_id DESC) = 1
),
changes AS (
    FROM states QUALIFY [product_sk, revision_id] IS DISTINCT FROM
        lag([product_sk, revision_id]) OVER (PARTITION BY product_code ORDER BY day)
)
SELECT product_code, day AS from_date,
       lead(day) OVER (PARTITION BY product_code ORDER BY day) - 1 AS to_date,
       product_sk, revision_id, selling_price, mrp
FROM changes QUALIFY product_sk IS NOT NULL
"""
