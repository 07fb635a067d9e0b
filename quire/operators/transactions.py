"""Operators over the transactions export (``txn_input``): enrichment with
line totals and calendar columns, line-level validation, de-duplication of
re-delivered lines, id versions and per-file quality.

Every operator is a DataFrame-to-DataFrame function; none collects rows. The
export's natural line identity is (source_file, line_no): re-delivered copies
of a line are equal in every column, so grouping by that pair is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import (date_value, line_total, price_value,
                                  product_key, sorted_reasons, strip_ws)

TXN_COLUMNS = ["txn_id", "product", "price", "quantity", "date",
               "source_file", "line_no", "landed_at"]
ENRICHED_COLUMNS = TXN_COLUMNS + ["total", "year", "month"]


def enrich(txn: DataFrame) -> DataFrame:
    """All input columns, then total and, if there is a ``date``, year and
    month. Input columns of these names are replaced.

    ``total`` is the price value times quantity (unrounded double).
    ``year``/``month`` come from the date value; rows whose date is invalid
    keep null calendar columns and are not dropped.
    """
    new = {"total": line_total(F.col("price").cast("string"), "quantity")}
    if "date" in txn.columns:
        d = date_value(F.col("date").cast("string"))
        new |= {"year": F.year(d).cast("int"), "month": F.month(d).cast("int")}
    return txn.select(*[F.col(f"`{c}`") for c in txn.columns if c not in new],
                      *[value.alias(name) for name, value in new.items()])


def revenue_lines(txn: DataFrame) -> DataFrame:
    """Rows the revenue reports count, with their derived values: (year,
    month, product key, total, quantity). Rows with a null total, an invalid
    date or no product key keep null values here; :func:`counted` tells
    them apart. Repeated rows count as given."""
    d = date_value("date")
    return txn.select(
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        product_key("product").alias("product"),
        line_total("price", "quantity"),
        F.col("quantity"),
    )


def counted() -> Column:
    """Condition of a row counted by the revenue reports."""
    return F.col("total").isNotNull() & F.col("year").isNotNull() & F.col("product").isNotNull()


def _rules() -> list[tuple[str, Column]]:
    return [
        ("product_missing", F.col("product").isNull() | (strip_ws("product") == "")),
        ("price_invalid", price_value("price").isNull()),
        ("quantity_missing", F.col("quantity").isNull()),
        ("date_invalid", date_value("date").isNull()),
    ]


def distinct_lines(txn: DataFrame) -> DataFrame:
    """One row per (source_file, line_no), all columns unchanged.

    Copies of a line are equal in every column, so distinct rows are distinct
    lines. That is a hash aggregate with map-side combine: a heavily
    re-delivered file shrinks before the shuffle.
    """
    return txn.distinct()


def with_reasons(txn: DataFrame) -> DataFrame:
    """Rows with ``reasons``: the names of the rules they fail, sorted."""
    return txn.withColumn("reasons", sorted_reasons(*_rules()))


def validate_lines(txn: DataFrame) -> DataFrame:
    """Distinct lines with ``reasons``: the failing rule names, sorted."""
    return with_reasons(distinct_lines(txn))


def quarantine(txn: DataFrame) -> DataFrame:
    """Distinct lines failing at least one rule, as (source_file, line_no,
    txn_id, reasons). Copies of a line fail alike, so failing rows are
    selected first and only they are de-duplicated."""
    failing = with_reasons(txn).where(F.size("reasons") > 0)
    return (failing.select("source_file", "line_no", "txn_id", "reasons")
            .dropDuplicates(["source_file", "line_no"]))


def valid_lines(txn: DataFrame) -> DataFrame:
    """Distinct lines passing every rule, with the export's columns."""
    passing = with_reasons(txn).where(F.size("reasons") == 0).select(*TXN_COLUMNS)
    return distinct_lines(passing)


def lateness_days(txn: DataFrame) -> DataFrame:
    """Adds ``sale_date`` (date value) and ``lateness_days``: days from the
    sale date to the calendar date of landed_at."""
    return (txn.withColumn("sale_date", date_value("date"))
            .withColumn("lateness_days",
                        F.datediff(F.to_date("landed_at"), F.col("sale_date")).cast("int")))


def late_rows(txn: DataFrame) -> DataFrame:
    """Distinct lines whose valid sale date lies more than one day before the
    day they landed.

    Copies of a line are verbatim, so late lines are selected first and only
    they are de-duplicated: the shuffle carries the few late rows, not the
    whole export.
    """
    late = (lateness_days(txn).where(F.col("lateness_days") > 1)
            .select("source_file", "line_no", "txn_id", "sale_date", "landed_at",
                    "lateness_days"))
    return late.dropDuplicates(["source_file", "line_no"])


def file_quality(txn: DataFrame) -> DataFrame:
    """Per export file: rows, distinct lines, repeats, rule failures over
    distinct lines, late lines and first landing time.

    Two aggregations: per line (collapsing copies, counting them) and then per
    file. Both are partial-aggregated before their shuffle, so a file with
    many copies of its lines never moves those copies.
    """
    rules = dict(_rules())
    d = date_value("date")
    per_line = txn.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("landed_at"),
        F.first(F.struct(
            rules["product_missing"].alias("product_missing"),
            rules["price_invalid"].alias("price_invalid"),
            rules["quantity_missing"].alias("quantity_missing"),
            rules["date_invalid"].alias("date_invalid"),
            (d.isNotNull() & (F.datediff(F.to_date("landed_at"), d) > 1)).alias("late"),
        )).alias("r"),
    )

    def n(flag: str) -> Column:
        return F.count(F.when(F.col(f"r.{flag}"), 1)).cast("bigint")

    return per_line.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        n("product_missing").alias("product_missing"),
        n("price_invalid").alias("price_invalid"),
        n("quantity_missing").alias("quantity_missing"),
        n("date_invalid").alias("date_invalid"),
        n("late").alias("late_lines"),
        F.min("landed_at").alias("first_landed"),
    )


def id_versions(txn: DataFrame) -> DataFrame:
    """Transaction ids delivered with at least two distinct contents
    (product, price, quantity, date; nulls equal to nulls).

    Copies of a line are collapsed first (one row per file line); the
    per-id aggregate then needs a single distinct count, which Spark plans
    as two hash aggregates instead of expanding every row per distinct. All
    groups are parts of an id, so rows are shuffled by it once.
    """
    content = F.struct("product", "price", "quantity", "date")
    per_line = txn.repartition("txn_id").groupBy("txn_id", "source_file", "line_no").agg(
        F.first(content).alias("content"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    per_id = per_line.groupBy("txn_id").agg(
        F.count_distinct("content").alias("versions"),
        F.count(F.lit(1)).alias("lines"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"))
    return per_id.where(F.col("versions") >= 2).select(
        "txn_id", F.col("versions").cast("bigint"), F.col("lines").cast("bigint"),
        "first_landed", "last_landed")


def latest_per_id(txn: DataFrame) -> DataFrame:
    """One row per txn_id: the row with the greatest (landed_at, source_file,
    line_no), all columns unchanged. ``max_by`` over a struct is a partial
    aggregate, so a hot id is reduced map-side before the shuffle."""
    order = F.struct("landed_at", "source_file", "line_no")
    row = F.struct(*TXN_COLUMNS)
    return (txn.groupBy("txn_id").agg(F.max_by(row, order).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in TXN_COLUMNS]))


def first_per_id(txn: DataFrame) -> DataFrame:
    """One row per txn_id: the row with the least (landed_at, source_file,
    line_no)."""
    order = F.struct("landed_at", "source_file", "line_no")
    row = F.struct(*TXN_COLUMNS)
    return (txn.groupBy("txn_id").agg(F.min_by(row, order).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in TXN_COLUMNS]))


def product_variants(txn: DataFrame) -> DataFrame:
    """Product keys spelled at least two ways: distinct raw spellings, rows,
    and the most frequent spelling (ties to the smallest text).

    Counting (key, spelling) first keeps the hot product's rows out of the
    shuffle: only one row per spelling and partition crosses it.
    """
    per_spelling = (txn.select(product_key("product").alias("key"), "product")
                    .where(F.col("key").isNotNull())
                    .groupBy("key", "product").agg(F.count(F.lit(1)).alias("n")))
    # The window runs over the small per-spelling table, not over raw rows.
    w = Window.partitionBy("key").orderBy(F.col("n").desc(), F.col("product").asc())
    ranked = per_spelling.withColumn("rk", F.row_number().over(w))
    return (ranked.groupBy("key").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.sum("n").cast("bigint").alias("rows"),
        F.max(F.when(F.col("rk") == 1, F.col("product"))).alias("top_spelling"))
        .where(F.col("spellings") >= 2)
        .select(F.col("key").alias("product"), "spellings", "rows", "top_spelling"))
