"""DuckDB reference SQL for the queries in ``ingest``."""

LINE_REVENUE = """CASE WHEN line_type IN ('SALE', 'RETURN', 'DISCOUNT', 'VOID')
    THEN qty::DECIMAL(24, 3) * unit_price ELSE 0 END"""


def _trim_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def _parse_number_sql(column: str, sql_type: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    trimmed = _trim_sql(column)
    return f"if(regexp_full_match({trimmed}, '{pattern}'), TRY_CAST({trimmed} AS {sql_type}), NULL)"


_TYPED_FIELDS = f"""
    bill_no,
    CASE WHEN {_parse_number_sql("line_no", "DECIMAL(38, 18)")} % 1 = 0
         THEN {_parse_number_sql("line_no", "BIGINT")} END AS line_no,
    {_trim_sql("product_code")} AS product_code,
    {_parse_number_sql("qty", "DECIMAL(12, 3)")} AS qty,
    {_parse_number_sql("unit_price", "DECIMAL(12, 2)")} AS unit_price,
    upper({_trim_sql("line_type")}) AS line_type
"""

_UTC_TIMESTAMP = rf"""timezone('UTC', CASE
    WHEN abs({_parse_number_sql("ts", "DECIMAL(30, 12)")}) <= 9223372036
    THEN make_timestamp(trunc({_parse_number_sql("ts", "DECIMAL(30, 12)")} * 1000000)::BIGINT)
    WHEN regexp_full_match(
        {_trim_sql("ts")}, '(\d{{4}}-\d\d-\d\d[T ]|\d\d-\d\d-\d{{4}} )\d\d:\d\d:\d\d')
    THEN try_strptime(
        {_trim_sql("ts")}, ['%Y-%m-%dT%H:%M:%S', '%d-%m-%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S'])
END)"""

_CSV_CTES = r"""
texts AS (
    SELECT file_name, list_filter(
        string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM till_files
),
numbered AS (
    SELECT file_name, if(contains(lines[1], ','), ',', ';') AS sep,
           unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no
    FROM texts
),
cells AS (
    SELECT file_name, row_no, list_transform(
        regexp_extract_all(sep || line, sep || '("(?:[^"]|"")*"|[^' || sep || ']*)', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM numbered
),
renamed AS (
    SELECT file_name, list_transform(fields, lambda f: CASE f
        WHEN 'item_code' THEN 'product_code' WHEN 'quantity' THEN 'qty'
        WHEN 'rate' THEN 'unit_price' WHEN 'type' THEN 'line_type' WHEN 'txn_time' THEN 'ts'
        ELSE f END) AS names
    FROM cells WHERE row_no = 0
),
headers AS (
    SELECT * FROM renamed WHERE list_has_all(
        names, ['bill_no', 'line_no', 'product_code', 'qty', 'unit_price', 'line_type', 'ts'])
),
csv_records AS (
    SELECT file_name, row_no,
           fields[list_position(names, 'bill_no')] AS bill_no,
           fields[list_position(names, 'line_no')] AS line_no,
           fields[list_position(names, 'product_code')] AS product_code,
           fields[list_position(names, 'qty')] AS qty,
           fields[list_position(names, 'unit_price')] AS unit_price,
           fields[list_position(names, 'line_type')] AS line_type,
           fields[list_position(names, 'ts')] AS ts
    FROM cells JOIN headers USING (file_name) WHERE row_no > 0
)"""

_FILES_CTES = f"""{_CSV_CTES},
named AS (
    SELECT file_name, file_format,
           nullif(regexp_extract(file_name, 'SALES_(S[0-9]{{2}})_([0-9]{{8}})', 1), '') AS store_id,
           try_strptime(regexp_extract(file_name, 'SALES_(S[0-9]{{2}})_([0-9]{{8}})', 2),
                        '%Y%m%d')::DATE AS business_date
    FROM (SELECT file_name, 'csv' AS file_format FROM till_files
          UNION SELECT file_name, 'parquet' FROM till_rows)
),
files AS (
    SELECT *, CASE
        WHEN NOT ends_with(file_name, '.' || file_format) THEN 'IGNORED'
        WHEN store_id IS NULL THEN 'BAD_NAME'
        WHEN business_date IS NULL THEN 'BAD_DATE'
        WHEN file_format = 'csv' AND file_name NOT IN (SELECT file_name FROM headers)
            THEN 'MISSING_COLUMN'
        ELSE 'OK' END AS status
    FROM named
)"""

_RECORDS_CTES = f"""{_FILES_CTES},
raw AS (
    SELECT *, 'csv' AS file_format FROM csv_records
    UNION ALL BY NAME SELECT * EXCLUDE (received_at), 'parquet' AS file_format FROM till_rows
),
typed AS (
    SELECT file_name, row_no, store_id, {_TYPED_FIELDS}, {_UTC_TIMESTAMP} AS ts, business_date
    FROM raw JOIN files USING (file_name, file_format) WHERE status = 'OK'
),
records AS (
    SELECT *, row_number() OVER (
        PARTITION BY store_id, bill_no, line_no ORDER BY file_name, row_no) = 1 AS kept
    FROM typed
),
loaded AS (
    SELECT * EXCLUDE (file_name, row_no, kept), bill_no || '|' || line_no AS line_key,
           year(business_date)::INT AS year, month(business_date)::INT AS month
    FROM records WHERE kept
),
lake AS (
    SELECT *, year(business_date)::INT AS year, month(business_date)::INT AS month FROM lake_lines
)"""

_LINE_KEY_MATCH = """a.store_id = b.store_id AND a.bill_no IS NOT DISTINCT FROM b.bill_no
    AND a.line_no IS NOT DISTINCT FROM b.line_no"""

CSV_RECORDS = f"WITH {_CSV_CTES} SELECT * FROM csv_records"

FILE_STATUSES = f"WITH {_FILES_CTES} SELECT * FROM files"

TYPED_FIELDS = f"""
SELECT *, bill_no || '|' || line_no AS line_key
FROM (SELECT file_name, row_no, {_TYPED_FIELDS} FROM till_rows)
"""

TYPED_TIMES = (
    f"SELECT file_name, row_no, ts AS raw_ts, {_UTC_TIMESTAMP} AS ts FROM till_rows"
)

LOADED_LINES = f"WITH {_RECORDS_CTES} SELECT * FROM loaded"

FILE_AUDIT = f"""
WITH {_RECORDS_CTES}
SELECT file_name, count(DISTINCT file_name) AS files, count(kept) AS raw_rows,
       count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS removed_rows,
       count(kept) FILTER (line_no IS NULL OR qty IS NULL OR unit_price IS NULL OR ts IS NULL)
           AS bad_value_rows
FROM files LEFT JOIN records USING (file_name)
WHERE status = 'OK'
GROUP BY ROLLUP (file_name)
"""

RESEND_CONFLICTS = f"""
WITH {_RECORDS_CTES}, valued AS (SELECT *, coalesce({LINE_REVENUE}, 0) AS revenue FROM records)
SELECT a.file_name, a.row_no, a.store_id, a.bill_no, a.line_no, b.file_name AS kept_file_name,
       concat_ws(',',
           if(a.product_code IS DISTINCT FROM b.product_code, 'product_code', NULL),
           if(a.qty IS DISTINCT FROM b.qty, 'qty', NULL),
           if(a.unit_price IS DISTINCT FROM b.unit_price, 'unit_price', NULL),
           if(a.line_type IS DISTINCT FROM b.line_type, 'line_type', NULL),
           if(a.ts IS DISTINCT FROM b.ts, 'ts', NULL),
           if(a.business_date <> b.business_date, 'business_date', NULL)) AS changed_fields,
       (a.revenue - b.revenue)::DECIMAL(26, 5) AS revenue_delta
FROM valued a JOIN valued b ON {_LINE_KEY_MATCH}
WHERE b.kept AND NOT a.kept AND changed_fields <> ''
"""

REPLACED_PARTITIONS = f"""
WITH {_RECORDS_CTES}
SELECT store_id, year, month, replaced, count(*) AS row_count,
       round(sum({LINE_REVENUE}), 2) AS revenue
FROM (SELECT *, true AS replaced FROM loaded
      UNION ALL BY NAME
      SELECT *, false AS replaced FROM lake ANTI JOIN loaded USING (store_id, year, month))
GROUP BY ALL
"""

MERGED_LINES = f"""
WITH {_RECORDS_CTES}
SELECT *, false AS added FROM lake
UNION ALL BY NAME
SELECT *, true AS added FROM loaded a ANTI JOIN lake b ON {_LINE_KEY_MATCH}
"""

MERGED_PARTITIONS = f"""
SELECT store_id, year, month, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
       round(sum({LINE_REVENUE}), 2) AS revenue
FROM ({MERGED_LINES}) GROUP BY ALL
"""

KEY_CHECK = """
WITH variants AS (SELECT *, count(*) AS copies FROM lake_lines GROUP BY ALL),
line_keys AS (
    SELECT sum(copies) AS copies, count(*) AS variants
    FROM variants GROUP BY store_id, bill_no, line_no
)
SELECT coalesce(sum(copies), 0)::BIGINT AS total_rows, count(*) AS unique_line_keys,
       count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (variants > 1) AS conflicting_keys
FROM line_keys
"""

MASTER_VIOLATIONS = """
WITH checked AS (
    SELECT 'stores' AS table_name, count(*) AS row_count,
           count(*) - count(DISTINCT store_id) AS repeated_keys,
           count(*) FILTER (list_count([store_id, store_name, address_line, city, state, region,
               floor_area_sqft::TEXT, opened_on::TEXT]) < 8) AS null_rows,
           0::BIGINT AS orphan_rows, 0::BIGINT AS open_ended_rows
    FROM stores
    UNION ALL
    SELECT 'product_categories', count(*), count(*) - count(DISTINCT category_id),
           count(*) FILTER (
               list_count([category_id, category_name, department, gst_rate::TEXT]) < 4), 0, 0
    FROM product_categories
    UNION ALL
    SELECT 'products', count(*), count(*) - count(DISTINCT product_sk),
           count(*) FILTER (list_count([product_sk::TEXT, product_code, product_name, category_id,
               valid_from::TEXT, is_current::TEXT]) < 6),
           count(*) FILTER (category_id NOT IN (SELECT category_id FROM product_categories)),
           count(*) FILTER (valid_to IS NULL OR valid_to = DATE '9999-12-31')
    FROM products
    UNION ALL
    SELECT 'price_revisions', count(*), count(*) - count(DISTINCT revision_id),
           count(*) FILTER (list_count([revision_id::TEXT, product_sk::TEXT, mrp::TEXT,
               selling_price::TEXT, effective_from::TEXT]) < 5),
           count(*) FILTER (product_sk NOT IN (SELECT product_sk FROM products)),
           count(*) FILTER (effective_to IS NULL OR effective_to = DATE '9999-12-31')
    FROM price_revisions
)
SELECT *, sum(repeated_keys + null_rows + orphan_rows) OVER () = 0 AS loaded FROM checked
"""

PERIOD_ISSUES = """
WITH periods AS (
    SELECT 'products' AS table_name, product_sk AS row_id, product_code AS owner,
           valid_from AS starts, valid_to AS ends
    FROM products
    UNION ALL
    SELECT 'price_revisions', revision_id, product_sk::TEXT, effective_from, effective_to
    FROM price_revisions
),
reached AS (
    SELECT *, max(ends) OVER (PARTITION BY table_name, owner ORDER BY starts, row_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM periods WHERE starts <= ends
)
SELECT table_name, row_id, owner, 'INVERTED' AS issue, starts AS from_date, ends AS to_date
FROM periods WHERE starts > ends
UNION ALL
SELECT table_name, row_id, owner, 'OVERLAP', starts, least(ends, reach)
FROM reached WHERE starts <= reach
UNION ALL
SELECT table_name, row_id, owner, 'GAP', reach + 1, starts - 1 FROM reached WHERE starts > reach + 1
"""

REPAIRED_PARTITIONS = """
WITH judged AS (
    SELECT store_id, year(business_date)::INT AS year, month(business_date)::INT AS month,
           row_number() OVER (
               PARTITION BY store_id, bill_no, line_no ORDER BY business_date) > 1 AS is_surplus
    FROM lake_lines
)
SELECT store_id, year, month, count(*) AS rows_before,
       count(*) FILTER (is_surplus) AS rows_quarantined,
       count(*) FILTER (NOT is_surplus) AS rows_after, bool_or(is_surplus) AS rewritten
FROM judged GROUP BY ALL
"""
