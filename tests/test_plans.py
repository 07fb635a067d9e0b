"""Plan shape: enrichment and search documents run without Python, and
enrichment needs no shuffle; scans read only the needed columns."""

import os

from quire.operators import revenue, transactions as tx
from quire.sources import search


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_enrichment_is_jvm_only_without_shuffle(spark):
    plan = _plan(tx.enrich(_table(spark, "txn_input")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_search_docs_are_parsed_in_the_jvm(spark):
    plan = _plan(search.docs(_table(spark, "search_responses")))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan
    assert plan.count("from_json") >= 1


def test_revenue_scan_reads_four_columns(spark):
    plan = _plan(revenue.monthly_product_revenue(_table(spark, "txn_input")))
    assert "ReadSchema: struct<product:string,price:string,quantity:bigint,date:string>" in plan


def test_id_versions_shuffle_once(spark):
    """All groupings of versions are within an id, so rows move once."""
    from quire.operators.transactions import id_versions
    rows = spark.range(100).selectExpr(
        "id % 40 as txn_id", "'p' as product", "cast(id % 3 as string) as price", "1L as quantity", "'2024-01-01' as date",
        "'f' as source_file", "cast(id as int) as line_no", "timestamp'2024-01-02' as landed_at")
    found = id_versions(rows)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r["versions"], r["lines"]) for r in found.collect()} == {(3, 3), (2, 2)}
