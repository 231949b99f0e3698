"""Maps each query that has an exact SQL equivalent to its reference SQL statement."""

from tendertill.queries import (
    duplicates_sql,
    index,
    ingest_sql,
    revenue,
    revenue_sql,
    similarity,
    similarity_sql,
    streams,
    warehouse_sql,
)

SQL_CASES = {
    revenue.store_month_revenue: revenue_sql.STORE_MONTH_REVENUE,
    revenue.monthly_revenue: revenue_sql.MONTHLY_REVENUE,
    revenue.store_performance: revenue_sql.STORE_PERFORMANCE,
    revenue.top_products_by_category: revenue_sql.TOP_PRODUCTS,
    revenue.revenue_bridge: revenue_sql.REVENUE_BRIDGE,
    revenue.reissued_code_revenue: revenue_sql.REISSUED_CODE_REVENUE,
    revenue.bill_balance_check: revenue_sql.FAULTY_BILLS,
    revenue.unmatched_voids: revenue_sql.UNMATCHED_VOIDS,
    revenue.frequent_baskets: revenue_sql.FREQUENT_BASKETS,
    revenue.missing_export_days: revenue_sql.MISSING_DATE_RANGES,
    revenue.read_finance_ledger: revenue_sql.LEDGER_POSTINGS,
    revenue.finance_reconciliation: revenue_sql.RECONCILIATION,
    streams.stream_till_ingest: ingest_sql.LOADED_LINES,
    streams.stream_daily_revenue: revenue_sql.DAILY_REVENUE,
    streams.stream_dashboard_revenue: warehouse_sql.DASHBOARD,
    streams.stream_bill_totals: revenue_sql.BILL_TOTALS,
    streams.stream_finance_reconciliation: revenue_sql.RECONCILIATION,
    similarity.load_notice_corpus: similarity_sql.NOTICES_READ_BACK,
    similarity.top_portals: similarity_sql.TOP_PORTALS,
    similarity.mask_notice_text: similarity_sql.MASKED_TEXT,
    similarity.normalize_notices: similarity_sql.NORMALIZED_TEXT,
    similarity.label_counts: similarity_sql.LABEL_COUNTS,
    similarity.label_conflicts: similarity_sql.LABEL_CONFLICTS,
    similarity.score_labelled_pairs: similarity_sql.PAIR_SCORES,
    similarity.similarity_by_label: similarity_sql.SIMILARITY_BY_LABEL,
    similarity.example_pairs: similarity_sql.EXAMPLE_PAIRS,
    similarity.threshold_errors: similarity_sql.THRESHOLD_ERRORS,
    similarity.threshold_sweep: similarity_sql.THRESHOLD_SWEEP,
    similarity.learn_similarity_threshold: similarity_sql.LEARNED_THRESHOLD,
    index.append_lsh_index: duplicates_sql.INDEX_LOADS,
}
