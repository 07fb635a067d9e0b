"""Operators over the shop's SQL order table (``book_orders``) and the series
of full snapshots taken from it (``order_snapshots``).

Snapshot comparisons pair each stamp with the one before it. The list of
stamps is tiny (one per extraction run), so it is the only thing ordered by
a global window; the rows themselves are compared by joins keyed on
(stamp, order_id), which shuffle by key and scale with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import name_key, sorted_reasons, strip_ws
from quire.session import stored

ORDER_COLUMNS = ["order_id", "book_title", "quantity", "price"]
CONTENT = ["book_title", "quantity", "price"]


def validate_orders(orders: DataFrame) -> DataFrame:
    """Orders failing at least one rule, with the sorted failing rule names."""
    rules: list[tuple[str, Column]] = [
        ("title_missing", F.col("book_title").isNull() | (strip_ws("book_title") == "")),
        ("quantity_missing", F.col("quantity").isNull()),
        ("quantity_not_positive", F.col("quantity") <= 0),
        ("price_missing", F.col("price").isNull()),
        ("price_not_positive", F.col("price") <= 0),
    ]
    return (orders.select("order_id", sorted_reasons(*rules).alias("reasons"))
            .where(F.size("reasons") > 0))


def title_revenue(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per title key (case and spacing merged)."""
    rows = orders.select(name_key("book_title").alias("title"), "quantity", "price")
    return (rows.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0.0)).alias("revenue")))


def distinct_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """The content of each snapshot: its set of distinct rows (a run repeated
    under the same stamp collapses onto it)."""
    return snapshots.select("snapshot", *ORDER_COLUMNS).distinct()


def stamp_pairs(snapshots: DataFrame) -> DataFrame:
    """(snapshot, previous): each distinct stamp with the stamp before it.

    One row per extraction run, so the global ordering window is over a
    table whose size is the number of runs, not the number of rows. It is
    written out: Spark then knows how small it is, and needn't bring all rows
    of a snapshot together to join them with it.
    """
    stamps = snapshots.select("snapshot").distinct()
    return stored(stamps.withColumn("previous", F.lag("snapshot").over(Window.orderBy("snapshot"))), "snapshot-stamps")


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Row-level changes between consecutive snapshots: insert, delete,
    update (nulls equal to nulls), keyed by (later stamp, order_id).

    The earlier snapshot's rows are re-labelled with the stamp that follows
    it, then one full outer join on (stamp, order_id) pairs old and new.
    """
    rows = distinct_snapshot_rows(snapshots)
    pairs = stamp_pairs(snapshots).where(F.col("previous").isNotNull())
    new = rows.join(pairs.select("snapshot"), "snapshot").withColumn("_new", F.lit(True))
    old = (rows.withColumnRenamed("snapshot", "previous")
           .join(pairs, "previous")
           .select("snapshot", "order_id", F.lit(True).alias("_old"),
                   *[F.col(c).alias(f"old_{c}") for c in CONTENT]))
    both = new.join(old, ["snapshot", "order_id"], "full_outer")
    same = F.lit(True)
    for c in CONTENT:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    change = (F.when(F.col("_old").isNull(), "insert")
              .when(F.col("_new").isNull(), "delete")
              .when(~same, "update"))
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    deleted = F.col("change") == "delete"
    return out.select(
        "snapshot", "order_id", "change",
        *[F.when(deleted, F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in CONTENT])


def snapshot_dedup(snapshots: DataFrame) -> DataFrame:
    """Per stamp: distinct rows, and whether its content equals the previous
    stamp's (false for the first). Equal content means no change rows."""
    counts = distinct_snapshot_rows(snapshots).groupBy("snapshot").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    changed = snapshot_changes(snapshots).select("snapshot").distinct() \
        .withColumn("changed", F.lit(True))
    return (stamp_pairs(snapshots).join(counts, "snapshot", "left")
            .join(changed, "snapshot", "left")
            .select("snapshot", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    (F.col("previous").isNotNull()
                     & F.col("changed").isNull()).alias("same_as_previous")))


def merge_snapshots(snapshots: DataFrame) -> DataFrame:
    """Current order table from the snapshot series: per order_id the content
    of the latest stamp holding it, that stamp, and ``deleted`` when the id
    is absent from the latest stamp overall.

    ``max_by`` is a partial aggregate, so applying a snapshot twice or under
    the same stamp changes nothing. The latest stamp is a one-row aggregate.
    """
    rows = distinct_snapshot_rows(snapshots)
    latest = rows.groupBy("order_id").agg(
        F.max_by(F.struct(*CONTENT), "snapshot").alias("r"),
        F.max("snapshot").alias("last_snapshot"))
    newest = snapshots.agg(F.max("snapshot").alias("newest")).withColumn("one", F.lit(1))
    return (latest.withColumn("one", F.lit(1)).join(F.broadcast(newest), "one")
            .select("order_id", *[F.col(f"r.{c}").alias(c) for c in CONTENT],
                    "last_snapshot",
                    (F.col("last_snapshot") != F.col("newest")).alias("deleted")))


def changed_ranges(snapshots: DataFrame, size: int = 100) -> DataFrame:
    """Ranges of ``size`` order ids whose rows differ between a snapshot and
    the one before, with their distinct rows before and after.

    Each range of a snapshot shrinks to a row count and a digest that doesn't
    depend on the order of rows; only those are compared, never the rows. Nulls
    count as values of their own.
    """
    content = [x for c in ORDER_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    ranges = (distinct_snapshot_rows(snapshots)
              .groupBy("snapshot", (F.col("order_id") - F.pmod("order_id", F.lit(size))).alias("range_start"))
              .agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*content)).alias("digest"),
                   F.bit_xor(F.xxhash64(F.lit(1), *content)).alias("second")))
    ranges = stored(ranges, "range-digests")
    pairs = stamp_pairs(snapshots).where(F.col("previous").isNotNull())
    new = ranges.join(pairs.select("snapshot"), "snapshot").select(
        "snapshot", "range_start", F.struct("rows", "digest", "second").alias("after"))
    old = ranges.withColumnRenamed("snapshot", "previous").join(pairs, "previous").select(
        "snapshot", "range_start", F.struct("rows", "digest", "second").alias("before"))
    return (new.join(old, ["snapshot", "range_start"], "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
            .select("snapshot", "range_start", F.coalesce("before.rows", F.lit(0)).alias("rows_before"),
                    F.coalesce("after.rows", F.lit(0)).alias("rows_after")))
