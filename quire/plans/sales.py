"""Jobs over the transactions export. Each takes the session and the folder
holding the raw tables, and returns the job's result as a DataFrame; jobs
with sinks write under the application's shared work folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import revenue, transactions as tx
from quire.operators.landed_exports import landed_differences
from quire.plans import landing_csv, merge, publish, sinks
from quire.session import fresh_dir, small_tasks
from quire.sources.tables import read_table


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_input")


def monthly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_product_revenue(_txn(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_revenue(_txn(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_products_by_month(_txn(spark, data_dir), 10)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_rollup(_txn(spark, data_dir))


def product_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.product_running_revenue(_txn(spark, data_dir))


def heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.heavy_products(_txn(spark, data_dir), 0.01)


def monthly_distinct_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_distinct_txns(_txn(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.product_variants(_txn(spark, data_dir))


def late_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.late_rows(_txn(spark, data_dir))


def transaction_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.file_quality(_txn(spark, data_dir))


def txn_id_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.id_versions(_txn(spark, data_dir))


def dedup_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated lines as a table and return it read back."""
    out = fresh_dir(spark, "transaction_lines")
    with small_tasks(spark):
        return publish.write_table(tx.distinct_lines(_txn(spark, data_dir)), out)


def validate_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines to a clean table and failing lines, with reasons,
    to a quarantine table; return the quarantine table read back.

    Rows are split by the rules before de-duplication, so each table's
    shuffle carries only its own rows and nothing is materialised twice.
    """
    root = fresh_dir(spark, "transaction_validation")
    txn = _txn(spark, data_dir)
    with small_tasks(spark):
        sinks.write_parquet(tx.valid_lines(txn), f"{root}/valid")
        sinks.write_parquet(tx.quarantine(txn), f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "publish_transactions")
    return publish.publish_transactions(_txn(spark, data_dir), f"{root}/sales",
                                        sinks.CatalogTable("transactions", f"{root}/serving/transactions"))


def backfill_transaction_month(spark: SparkSession, data_dir: str,
                               year: int = 2024, month: int = 6) -> DataFrame:
    """Publish once, then recompute (year, month) and replace that partition."""
    root = fresh_dir(spark, "backfill")
    txn = _txn(spark, data_dir)
    publish.publish_transactions(txn, f"{root}/sales", None)
    return publish.backfill_month(txn, f"{root}/sales", year, month)


def merge_transactions_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into a table keyed by txn_id, one batch per landing
    year (in landed_at order); the latest delivered version of each id wins."""
    root = fresh_dir(spark, "transactions_by_id")
    txn = _txn(spark, data_dir)
    target = merge.KeyedTable(root, ["txn_id"], merge.newest("landed_at", "source_file", "line_no"),
                              merge.buckets_for(txn.count()))
    for batch in merge.batches_by_year(txn, "landed_at"):
        target.merge(batch)
    return target.read(spark)


def land_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export's five columns as header CSV and read it back."""
    out = fresh_dir(spark, "transactions_csv")
    return landing_csv.land_transactions(_txn(spark, data_dir), out)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_restatements(_txn(spark, data_dir))


def landed_transactions_vs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that only the landed export files or only the export holds."""
    return landed_differences(read_table(spark, data_dir, "export_files"), _txn(spark, data_dir))
