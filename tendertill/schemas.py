"""Input table schemas and key columns shared across modules."""

TILL_FIELDS = (
    "bill_no",
    "line_no",
    "product_code",
    "qty",
    "unit_price",
    "line_type",
    "ts",
)
LINE_KEY = ("store_id", "bill_no", "line_no")
STORE_MONTH_KEY = ("store_id", "year", "month")
BUCKET_COLUMNS = ("band", "bucket_key")
PAIR_KEY = ("notice_id_a", "notice_id_b")

# For sort-based joins and aggregations, which are fastest with a high-cardinality column first.
BUCKET_COLUMNS_KEY_FIRST = ("bucket_key", "band")

TABLE_SCHEMAS = {
    "till_files": "file_name string, received_at timestamp, csv_text string",
    "till_rows": (
        "file_name string, row_no bigint, received_at timestamp, bill_no string, line_no string,"
        " product_code string, qty string, unit_price string, line_type string, ts string"
    ),
    "lake_lines": (
        "store_id string, business_date date, bill_no string, line_no bigint,"
        " product_code string, qty decimal(12,3), unit_price decimal(12,2), line_type string,"
        " ts timestamp"
    ),
    "stores": (
        "store_id string, store_name string, address_line string, city string, state string,"
        " region string, floor_area_sqft int, opened_on date"
    ),
    "product_categories": (
        "category_id string, category_name string, department string, gst_rate decimal(4,3)"
    ),
    "products": (
        "product_sk bigint, product_code string, product_name string, category_id string,"
        " brand string, pack_size string, uom string, valid_from date, valid_to date,"
        " is_current boolean"
    ),
    "price_revisions": (
        "revision_id bigint, product_sk bigint, mrp decimal(12,2), selling_price decimal(12,2),"
        " effective_from date, effective_to date"
    ),
    "finance_ledger": "month_name string, finance_revenue string",
    "notices": (
        "notice_id string, portal_id string, published_at timestamp, title string, body string,"
        " estimated_value decimal(18,2), closing_date date"
    ),
    "labelled_pairs": (
        "notice_id_a string, notice_id_b string, label string, adjudicated_by string,"
        " adjudicated_on date"
    ),
}
