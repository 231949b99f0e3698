"""DuckDB reference SQL for the queries in ``revenue`` and their streaming counterparts."""

from tendertill.queries.ingest_sql import LINE_REVENUE
from tendertill.queries.warehouse_sql import PRODUCT_POINT_IN_TIME_JOIN, YEAR_AND_MONTH

_NET_REVENUE = f"round(sum({LINE_REVENUE}), 2)"

STORE_MONTH_REVENUE = f"""
SELECT store_id, {_NET_REVENUE} AS revenue FROM lake_lines
WHERE store_id = 'S05' AND business_date >= '2024-10-01' AND business_date < '2024-11-01'
GROUP BY ALL
"""

MONTHLY_REVENUE = f"""
SELECT year(business_date)::INT AS year, month(business_date)::INT AS month_number,
       monthname(business_date) AS month_name, {_NET_REVENUE} AS revenue
FROM lake_lines GROUP BY ALL
"""

DAILY_REVENUE = f"""
SELECT store_id, business_date, count(*) AS line_count, {_NET_REVENUE} AS revenue,
       max(ts) AS last_ts
FROM lake_lines GROUP BY ALL
"""

STORE_PERFORMANCE = f"""
WITH months AS (SELECT *, unnest(range(1, 13))::INT AS month_number FROM stores),
earned AS (
    SELECT m.store_id, month_number, region, coalesce({_NET_REVENUE}, 0) AS revenue,
           CASE WHEN floor_area_sqft > 0 THEN revenue / floor_area_sqft END::DOUBLE AS per_sqft
    FROM months m LEFT JOIN lake_lines l ON l.store_id = m.store_id
        AND year(business_date) = 2024 AND month(business_date) = month_number
    GROUP BY m.store_id, month_number, region, floor_area_sqft
)
SELECT store_id, month_number, region, revenue,
       revenue - lag(revenue) OVER by_month AS month_change,
       sum(revenue) OVER by_month AS year_to_date, per_sqft AS revenue_per_sqft,
       CASE WHEN per_sqft IS NOT NULL THEN 1 + (
           SELECT count(*) FROM earned o
           WHERE o.region = e.region AND o.month_number = e.month_number AND o.per_sqft > e.per_sqft
       ) END::INT AS region_rank
FROM earned e
WINDOW by_month AS (PARTITION BY store_id ORDER BY month_number)
"""

TOP_PRODUCTS = f"""
WITH earned AS (
    SELECT {YEAR_AND_MONTH}, category_id, product_sk, p.product_code, product_name,
           coalesce({_NET_REVENUE}, 0) AS revenue
    FROM lake_lines l JOIN {PRODUCT_POINT_IN_TIME_JOIN} GROUP BY ALL
)
SELECT year, month, category_id,
       (row_number() OVER (
           PARTITION BY year, month, category_id ORDER BY revenue DESC, product_sk))::INT AS place,
       product_sk, product_code, product_name, revenue
FROM earned QUALIFY place <= 10
"""

REVENUE_BRIDGE = f"""
WITH matched AS (
    SELECT business_date, coalesce({LINE_REVENUE}, 0) AS revenue,
           (SELECT count(*) FROM products p WHERE p.product_code = l.product_code
               AND business_date BETWEEN valid_from AND valid_to) AS n,
           CASE WHEN product_code = 'DISC' THEN 'discount'
                WHEN product_code IN (SELECT product_code FROM products) THEN 'known'
                ELSE 'unknown' END AS code
    FROM lake_lines l
)
SELECT {YEAR_AND_MONTH}, sum(revenue) AS net_revenue,
       sum(if(n = 0 AND code = 'discount', revenue, 0)) AS discount_revenue,
       sum(if(n = 0 AND code = 'unknown', revenue, 0)) AS unknown_code_revenue,
       sum(if(n = 0 AND code = 'known', revenue, 0)) AS out_of_period_revenue,
       sum(revenue * greatest(n - 1, 0)) AS overlap_revenue, sum(revenue * n) AS product_revenue
FROM matched GROUP BY ALL
"""

REISSUED_CODE_REVENUE = f"""
WITH sold AS (
    SELECT product_sk, product_code, category_id, {LINE_REVENUE} AS amount,
           business_date BETWEEN valid_from AND valid_to AS own
    FROM (SELECT * FROM products QUALIFY count(*) OVER (PARTITION BY product_code) > 1)
    LEFT JOIN lake_lines USING (product_code)
)
SELECT product_sk, product_code, category_id, count(*) FILTER (own) AS line_count,
       round(coalesce(sum(amount) FILTER (own), 0), 2) AS revenue,
       round(coalesce(sum(amount) FILTER (NOT own), 0), 2) AS misattributed_revenue
FROM sold GROUP BY ALL
"""

_BILLS = f"""
SELECT store_id, bill_no, min(business_date) AS business_date, count(*) AS line_count,
       coalesce({_NET_REVENUE}, 0) AS revenue,
       round(coalesce(sum(amount) FILTER (line_type = 'TAX'), 0), 2) AS tax,
       round(coalesce(sum(amount) FILTER (line_type = 'TENDER'), 0), 2) AS tendered,
       tendered - revenue - tax AS difference,
       CASE WHEN count(*) FILTER (line_type = 'TENDER') = 0 THEN 'NO_TENDER'
            WHEN abs(difference) > 0.01 THEN 'UNBALANCED' ELSE 'SETTLED' END AS status
FROM (SELECT *, qty::DECIMAL(24, 3) * unit_price AS amount FROM lake_lines)
WHERE bill_no IS NOT NULL GROUP BY store_id, bill_no
"""

BILL_TOTALS = f"SELECT * EXCLUDE (business_date, difference) FROM ({_BILLS})"

FAULTY_BILLS = f"""
SELECT * EXCLUDE (line_count, status), status AS issue FROM ({_BILLS}) WHERE status <> 'SETTLED'
"""

UNMATCHED_VOIDS = """
SELECT store_id, bill_no, product_code, unit_price,
       coalesce(sum(qty) FILTER (line_type = 'SALE'), 0) AS sold_qty,
       -coalesce(sum(qty) FILTER (line_type = 'VOID'), 0) AS voided_qty
FROM lake_lines WHERE bill_no IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (line_type = 'VOID') > 0 AND voided_qty > sold_qty
"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY store_id, bill_no) AS basket, product_sk
    FROM lake_lines l JOIN {PRODUCT_POINT_IN_TIME_JOIN} WHERE line_type = 'SALE' AND bill_no IS NOT NULL
),
total AS (SELECT max(basket) AS n FROM items),
held AS (
    SELECT basket, [product_sk] AS members FROM items
    UNION ALL
    SELECT basket, list_append(members, product_sk) FROM held JOIN items USING (basket)
    WHERE product_sk > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_sk)
        >= (SELECT greatest(5, n / 1000) FROM total)
)
SELECT array_to_string(members, ',') AS product_sks, len(members)::INT AS set_size,
       count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM held WHERE len(members) > 1 GROUP BY members
"""

MISSING_DATE_RANGES = """
WITH expected AS (
    SELECT store_id, unnest(generate_series(
        greatest(opened_on, (SELECT min(business_date) FROM lake_lines)),
        (SELECT max(business_date) FROM lake_lines), INTERVAL 1 DAY))::DATE AS business_date
    FROM stores
),
missing AS (
    SELECT *, business_date
        - (row_number() OVER (PARTITION BY store_id ORDER BY business_date))::INT AS run
    FROM expected ANTI JOIN lake_lines USING (store_id, business_date)
)
SELECT store_id, min(business_date) AS first_day, max(business_date) AS last_day,
       count(*)::INT AS days
FROM missing GROUP BY store_id, run
"""

LEDGER_POSTINGS = r"""
WITH months AS (SELECT unnest(range(1, 13))::INT AS month_number),
amounts AS (
    SELECT month_name, TRY_CAST(regexp_extract(finance_revenue,
        '^[\s\pZ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))[\s\pZ]*$', 1) AS DECIMAL(18, 2)) AS amount
    FROM finance_ledger
)
SELECT month_name, month_number, amount AS finance_revenue
FROM amounts
LEFT JOIN months ON lower(month_name) = lower(monthname(make_date(2024, month_number, 1)))
WHERE month_name <> '' AND amount IS NOT NULL
"""

RECONCILIATION = f"""
WITH tills AS (
    SELECT month_number, month_name, revenue AS lake_revenue
    FROM ({MONTHLY_REVENUE}) WHERE year = 2024
),
finance AS (
    SELECT month_number, sum(finance_revenue) AS finance_revenue
    FROM ({LEDGER_POSTINGS}) GROUP BY ALL
)
SELECT *, finance_revenue - lake_revenue AS difference,
       CASE WHEN abs(difference) < 0.01 THEN 'MATCH'
            WHEN month_number = 3 THEN 'REVENUE DEFINITION DIFFERENCE'
            WHEN month_number = 7 THEN 'SOURCE-DATA ISSUE'
            ELSE 'INVESTIGATE PIPELINE' END AS classification
FROM tills JOIN finance USING (month_number)
"""
