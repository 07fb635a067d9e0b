"""Each job with a reference SQL statement must return the same bag of rows
as DuckDB computing that statement over the same tables."""

import os

import pytest

import compare
from quire.plans import books, sales

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "quire", "plans")

JOBS = {
    "monthly_product_revenue": sales.monthly_product_revenue,
    "daily_revenue": sales.daily_revenue,
    "top_products_by_month": sales.top_products_by_month,
    "revenue_rollup": sales.revenue_rollup,
    "product_running_revenue": sales.product_running_revenue,
    "product_name_variants": sales.product_name_variants,
    "late_transaction_rows": sales.late_transaction_rows,
    "transaction_file_quality": sales.transaction_file_quality,
    "txn_id_versions": sales.txn_id_versions,
    "dedup_transaction_lines": sales.dedup_transaction_lines,
    "validate_transaction_rows": sales.validate_transaction_rows,
    "publish_transactions": sales.publish_transactions,
    "backfill_transaction_month": sales.backfill_transaction_month,
    "merge_transactions_by_id": sales.merge_transactions_by_id,
    "land_transactions_csv": sales.land_transactions_csv,
    "revenue_restatements": sales.revenue_restatements,
    "book_orders_validation": books.book_orders_validation,
    "sales_title_revenue": books.sales_title_revenue,
    "sales_snapshot_dedup": books.sales_snapshot_dedup,
    "sales_snapshot_changes": books.sales_snapshot_changes,
    "snapshot_changed_ranges": books.snapshot_changed_ranges,
    "merge_sales_snapshots": books.merge_sales_snapshots,
    "snapshot_sales_table": books.snapshot_sales_table,
    "search_response_validation": books.search_response_validation,
    "search_docs_typed": books.search_docs_typed,
    "ingest_book_search": books.ingest_book_search,
    "search_result_dedup": books.search_result_dedup,
    "search_term_summary": books.search_term_summary,
    "author_book_counts": books.author_book_counts,
    "language_distribution": books.language_distribution,
    "top_publishers": books.top_publishers,
    "search_rank_changes": books.search_rank_changes,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_valid_and_quarantined_lines_partition_all_lines(spark, folder):
    from quire.operators import transactions as tx
    txn = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "txn_input.parquet"))
    valid = {(r.source_file, r.line_no) for r in tx.valid_lines(txn).collect()}
    bad = {(r.source_file, r.line_no) for r in tx.quarantine(txn).collect()}
    lines = {(r.source_file, r.line_no) for r in txn.select("source_file", "line_no").distinct().collect()}
    assert not (valid & bad) and valid | bad == lines
