"""Revenue reports over the transactions export.

All reports start from :func:`quire.operators.transactions.revenue_lines`,
which projects five narrow columns right after the scan, so only the product,
price, quantity and date columns are read. Aggregations are hash aggregates
with map-side partial aggregation: the hot product (a tenth of all rows) is
reduced to one row per task before any shuffle.

The text rules (price, date and name parsing) are the costly part of these
plans. They are evaluated once per row: rows that do not count are kept out
by conditional aggregates, and groups that hold no counted row are dropped
after the aggregation with a condition over an aggregate, which the
optimizer cannot push back below it. A filter on the derived columns would
be pushed under the projection and evaluate every rule a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import date_value, line_total, product_key
from quire.operators.transactions import counted, revenue_lines


def _only_counted_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Drop groups without counted rows or with a null key. The condition
    reads the aggregate ``lines``, so it stays above the aggregation."""
    valid = F.lit(True)
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    return df.where(F.when(F.col("lines") > 0, valid).otherwise(F.lit(False)))


def monthly_product_revenue(txn: DataFrame) -> DataFrame:
    """Revenue, units and lines per (year, month, product key)."""
    ok = counted()
    agg = revenue_lines(txn).groupBy("year", "month", "product").agg(
        F.sum(F.when(ok, F.col("total"))).alias("revenue"),
        F.sum(F.when(ok, F.col("quantity"))).cast("bigint").alias("units"),
        F.count(F.when(ok, F.lit(1))).cast("bigint").alias("lines"))
    return _only_counted_groups(agg, "year", "month", "product")


def daily_revenue(txn: DataFrame) -> DataFrame:
    """Revenue, lines and distinct product keys per sale date."""
    rows = txn.select(date_value("date").alias("date"), line_total("price", "quantity"),
                      product_key("product").alias("product"))
    ok = F.col("total").isNotNull()
    agg = rows.groupBy("date").agg(
        F.sum("total").alias("revenue"),
        F.count(F.when(ok, F.lit(1))).cast("bigint").alias("lines"),
        F.count_distinct(F.when(ok, F.col("product"))).cast("bigint").alias("products"))
    return _only_counted_groups(agg, "date")


def top_products_by_month(txn: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue per month, ties at the cut kept.

    Revenues are compared rounded to two decimals; rank is 1 plus the number
    of products with strictly greater revenue (SQL ``rank``). The window runs
    over the monthly table, one row per month and product.
    """
    monthly = monthly_product_revenue(txn)
    w = Window.partitionBy("year", "month").orderBy(F.round("revenue", 2).desc())
    return (monthly.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("year", "month", "rank", "product", "revenue"))


def revenue_rollup(txn: DataFrame) -> DataFrame:
    """Revenue and lines at product, month, year and grand-total level.

    The rollup runs over the monthly table (one row per month and product),
    so its four-fold expansion touches pre-aggregated rows, not raw lines.
    """
    level = (F.when(F.grouping_id() == 0, "product")
             .when(F.grouping_id() == 1, "month")
             .when(F.grouping_id() == 3, "year")
             .otherwise("all"))
    return (monthly_product_revenue(txn).rollup("year", "month", "product").agg(
        level.alias("level"),
        F.sum("revenue").alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"))
        .select("level", "year", "month", "product", "revenue", "lines"))


def product_running_revenue(txn: DataFrame) -> DataFrame:
    """Monthly revenue per product with its running total in calendar order."""
    monthly = monthly_product_revenue(txn)
    w = (Window.partitionBy("product").orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("product", "year", "month", "revenue",
                          F.sum("revenue").over(w).alias("cumulative_revenue"))


def heavy_products(txn: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product keys holding at least ``min_share`` of all keyed rows.

    Counts are exact (a partial-aggregated count per key, so the estimate has
    no error); the total N is a one-row aggregate joined back by broadcast,
    whose size is one row by construction.
    """
    counts = (txn.select(product_key("product").alias("product"))
              .groupBy("product").agg(F.count(F.lit(1)).alias("lines")))
    counts = _only_counted_groups(counts, "product")
    total = counts.agg(F.sum("lines").alias("total")).withColumn("one", F.lit(1))
    return (counts.withColumn("one", F.lit(1))
            .join(F.broadcast(total), "one")
            .where(F.col("lines") >= F.col("total") * F.lit(min_share))
            .select("product", F.col("lines").cast("double").alias("approx_rows"),
                    (F.col("lines") / F.col("total")).alias("share")))


def monthly_distinct_txns(txn: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """Estimated distinct txn_id per sale month (HyperLogLog++).

    ``rsd`` 0.0075 gives 2^15 registers per month (a standard error of about
    0.6%), so the estimate is within 2% of the exact count far more often
    than 95% of the time, with small, fixed-size per-task buffers.
    """
    d = date_value("date")
    rows = txn.select(F.year(d).cast("int").alias("year"),
                      F.month(d).cast("int").alias("month"), "txn_id")
    agg = rows.groupBy("year", "month").agg(
        F.approx_count_distinct("txn_id", rsd).cast("double").alias("approx_ids"),
        F.count(F.lit(1)).alias("lines"))
    return _only_counted_groups(agg, "year", "month").drop("lines")


def revenue_restatements(txn: DataFrame) -> DataFrame:
    """Revenue per month as first delivered and as it stands now, each id
    counted once, with how many ids changed their total or month.

    Ids without a valid date in either version belong to no month. An id that
    moved to another month counts in both.
    """
    d = date_value("date")
    lines = txn.select("txn_id", F.struct("landed_at", "source_file", "line_no").alias("delivered"),
                       F.struct(F.year(d).alias("year"), F.month(d).alias("month"),
                                line_total("price", "quantity")).alias("version"))
    ids = (lines.groupBy("txn_id").agg(F.min_by("version", "delivered").alias("first"),
                                       F.max_by("version", "delivered").alias("current"))
           .withColumn("changed", ~F.col("first").eqNullSafe(F.col("current"))))

    def entry(month_of: str, *counted_versions: str):
        totals = [(F.col(v)["total"] if v in counted_versions else F.lit(None).cast("double")).alias(f"{v}_total")
                  for v in ("first", "current")]
        return F.struct(F.col(month_of)["year"].alias("year"), F.col(month_of)["month"].alias("month"), *totals)

    same_month = (F.col("first.year").eqNullSafe(F.col("current.year"))
                  & F.col("first.month").eqNullSafe(F.col("current.month")))
    entries = F.when(same_month, F.array(entry("current", "first", "current"))).otherwise(
        F.array(entry("first", "first"), entry("current", "current")))
    months = ids.select("changed", F.inline(entries)).where(F.col("year").isNotNull())
    return months.groupBy("year", "month").agg(
        F.coalesce(F.sum("first_total"), F.lit(0.0)).alias("first_revenue"),
        F.coalesce(F.sum("current_total"), F.lit(0.0)).alias("current_revenue"),
        F.count_if("changed").alias("restated"))
