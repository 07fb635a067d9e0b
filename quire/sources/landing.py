"""The landing folder, given as a file listing with contents
(``landing_files``: file_id, path, modified_at, length, content).

Selection (eligibility, newest file per store) is done with built-in
expressions on the listing *before* any content is touched, so Python only
ever sees the files that are read. Parsing runs per Arrow batch of files;
each file's records are emitted by one task, so a file's rows always appear
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import csv_text
from quire.functions.arrow import record_batches
from quire.functions.text import last_segment, path_segment, strip_ws
from quire.session import ship_package
from quire.storage import qualified

CONSOLIDATED_COLUMNS = [
    "id", "product", "price", "quantity", "date", "book_title", "title", "availability",
    "rating", "author", "year", "isbn", "publisher", "language", "edition_count",
]
BOOKS_COLUMNS = ["title", "price", "availability", "rating"]
API_BOOKS_COLUMNS = ["title", "author", "year", "isbn", "publisher", "language", "edition_count"]
SALES_COLUMNS = ["id", "book_title", "quantity", "price"]

# Header name sets of the known dataset kinds (order ignored).
KINDS = [
    ("transactions", ["id", "product", "price", "quantity"]),
    ("transactions", ["id", "product", "price", "quantity", "date"]),
    ("sales", ["id", "book_title", "quantity", "price"]),
    ("books", ["title", "price"]),
    ("books_wide", ["title", "price", "availability", "rating"]),
    ("api_books", ["title", "author", "year", "isbn", "publisher", "language", "edition_count"]),
]
SNAPSHOT_NAME = r"^sales_([0-9]{8}_[0-9]{6})\.csv$"


def file_name(col: str = "path") -> Column:
    return last_segment(col)


def is_eligible(name: Column, length: Column) -> Column:
    """Archived and read: name ends in '.csv' (case-sensitive), does not start
    with '_' or '.', and the file is not empty."""
    return (name.endswith(".csv") & ~name.startswith("_") & ~name.startswith(".")
            & (length > 0))


def listing(files: DataFrame) -> DataFrame:
    """The file listing with name, store (second path segment) and eligibility."""
    name = file_name("path")
    return files.select("file_id", "path", "modified_at", "length",
                        name.alias("name"), path_segment("path", 2).alias("store"),
                        is_eligible(name, F.col("length")).alias("eligible"))


def eligible_files(files: DataFrame) -> DataFrame:
    """Eligible files with their content."""
    return (files.withColumn("name", file_name("path"))
            .where(is_eligible(F.col("name"), F.col("length"))))


def header_of(content: Column) -> Column:
    """First line of the content without byte order mark or line end."""
    text = F.regexp_replace(content.cast("string"), "^\\x{FEFF}", "")
    return F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")


def kind_of(header: Column) -> Column:
    """Dataset kind from the set of header names; '' is 'blank'."""
    names = F.array_sort(F.split(header, ","))
    expr = F.when(header == "", "blank")
    for kind, cols in KINDS:
        expr = expr.when(names == F.array_sort(F.array(*[F.lit(c) for c in cols])), kind)
    return expr.otherwise("other")


def newest_per(files: DataFrame, *keys: str) -> DataFrame:
    """(file_id, *keys): the newest file (greatest modified_at, then file_id)
    per key. Callers join contents back by file_id afterwards, so the
    aggregation shuffles ids and times, never file contents."""
    return files.groupBy(*keys).agg(
        F.max(F.struct("modified_at", "file_id")).getField("file_id").alias("file_id"))


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """The files below a folder, as the table that all functions here take.

    ``path`` starts with the folder's own name, ``location`` is the whole path
    and ``file_id`` a hash of it. Contents are read only where they are used.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(qualified(spark, path)).toString()
    parent = root.rstrip("/").rpartition("/")[0]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(F.xxhash64("path").alias("file_id"), F.substr("path", F.lit(len(parent) + 2)).alias("path"),
                        F.col("modificationTime").alias("modified_at"), "length", "content",
                        F.col("path").alias("location"))


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for file_id, content in zip(batch.column("file_id"), batch.column("content")):
            if content.is_valid:
                yield file_id.as_py(), content.as_py()


def _aligned_batches(columns: list[str]):
    schema = pa.schema([("file_id", pa.int64()), ("record", pa.int32())]
                       + [(c, pa.string()) for c in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((file_id, n, *row) for file_id, content in _contents(batches)
                               for n, row in enumerate(csv_text.aligned(content, columns), start=1)), schema)
    return run


def csv_records(files: DataFrame, columns: list[str]) -> DataFrame:
    """Data records of the given files as text, aligned by header name to
    ``columns``: (file_id, record, *columns). ``record`` is the 1-based
    record number in its file, header not counted."""
    ship_package(files.sparkSession)
    ddl = ", ".join(["file_id bigint", "record int"] + [f"`{c}` string" for c in columns])
    return files.select("file_id", "content").mapInArrow(_aligned_batches(list(columns)), ddl)


_VALUE_SCHEMA = pa.schema([("kind", pa.string()), ("column", pa.string()), ("value", pa.string())])


def _column_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for kind, content in zip(batch.column("kind").to_pylist(), batch.column("content"), strict=True):
            names = list(dict.fromkeys(csv_text.read(content.as_py())[0]))
            yield from ((kind, name, None) for name in names)
            for row in csv_text.aligned(content.as_py(), names):
                yield from ((kind, name, value) for name, value in zip(names, row, strict=True) if value is not None)


def column_values(files: DataFrame) -> DataFrame:
    """Every non-empty value of eligible files that aren't blank, with the
    file's kind and its column's header name. Each column of a file also has
    one row without a value, so columns that are always empty show."""
    ship_package(files.sparkSession)
    kinds = eligible_files(files).select(kind_of(header_of(F.col("content"))).alias("kind"), "content")
    return kinds.where(F.col("kind") != "blank").mapInArrow(
        lambda batches: record_batches(_column_values(batches), _VALUE_SCHEMA), "kind string, column string, value string")


TRANSACTION_COLUMNS = ["id", "product", "price", "quantity", "date"]
_TRANSACTION_SCHEMA = pa.schema([("file_id", pa.int64()), ("record", pa.int32())]
                                + [(c, pa.string()) for c in TRANSACTION_COLUMNS]
                                + [("dated", pa.bool_()), ("further", pa.map_(pa.string(), pa.string()))])


def _transaction_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for file_id, content in _contents(batches):
        header = csv_text.read(content)[0]
        if not set(TRANSACTION_COLUMNS[:4]) <= set(header):
            continue
        further = [c for c in dict.fromkeys(header) if c not in (*TRANSACTION_COLUMNS, "total")]
        for n, row in enumerate(csv_text.aligned(content, TRANSACTION_COLUMNS + further), start=1):
            yield file_id, n, *row[:5], "date" in header, list(zip(further, row[5:]))


def transaction_records(files: DataFrame) -> DataFrame:
    """Data records, as text, of every eligible file whose header names the
    transaction columns. ``dated`` tells whether the file has a date column;
    ``further`` maps its other columns, but for a total, to their values."""
    ship_package(files.sparkSession)
    return eligible_files(files).select("file_id", "content").mapInArrow(
        lambda batches: record_batches(_transaction_rows(batches), _TRANSACTION_SCHEMA),
        "file_id bigint, record int, id string, product string, price string, quantity string, date string, "
        "dated boolean, further map<string,string>")


def consolidated(files: DataFrame) -> DataFrame:
    """Every eligible file's records, aligned by header name to the fifteen
    known column names, duplicates kept."""
    return csv_records(eligible_files(files), CONSOLIDATED_COLUMNS)


def inventory(files: DataFrame) -> DataFrame:
    """One row per file: name, eligibility, header, kind and record count."""
    name = file_name("path")
    eligible = is_eligible(name, F.col("length"))
    base = files.select("file_id", name.alias("name"), eligible.alias("eligible"),
                        F.when(eligible, header_of(F.col("content"))).alias("header"))
    counts = (csv_records(eligible_files(files), [])
              .groupBy("file_id").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    return (base.join(counts, "file_id", "left")
            .select("file_id", "name", "eligible", "header",
                    F.when(F.col("eligible"), kind_of(F.col("header"))).alias("kind"),
                    F.when(F.col("eligible"), F.coalesce("n", F.lit(0)))
                    .cast("bigint").alias("records")))


def schema_drift(files: DataFrame) -> DataFrame:
    """Distinct header layouts of eligible files, with file counts and the
    first and last modification time."""
    e = eligible_files(files).withColumn("header", header_of(F.col("content")))
    return (e.where(F.col("header") != "").groupBy("header").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"))
        .select("header", F.size(F.split("header", ",")).cast("int").alias("columns"),
                "files", "first_seen", "last_seen", kind_of(F.col("header")).alias("kind")))


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_double(col: Column) -> Column:
    """Text read as a double when it is a plain decimal number, else null."""
    t = strip_ws(col)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def as_int(col: Column) -> Column:
    """Text read as an int when it is a whole number, also written as '2016.0'."""
    d = as_double(col)
    return F.when(d == F.floor(d), d.try_cast("int"))


def as_long(col: Column) -> Column:
    """Text read as a bigint when it is a whole number."""
    t = strip_ws(col)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def store_files(files: DataFrame, exact_name: str) -> DataFrame:
    """Per store, the newest file named exactly ``exact_name``."""
    named = (files.withColumn("name", file_name("path"))
             .where(F.col("name") == exact_name)
             .withColumn("store", path_segment("path", 2)))
    return newest_per(named.select("file_id", "store", "modified_at"), "store") \
        .join(files.select("file_id", "content"), "file_id")


def scraped_books(files: DataFrame) -> DataFrame:
    """Typed records of each store's newest ``books.csv``."""
    chosen = store_files(files, "books.csv")
    recs = csv_records(chosen, BOOKS_COLUMNS).join(chosen.select("file_id", "store"), "file_id")
    return recs.select("store", F.col("title"), as_double(F.col("price")).alias("price"),
                       F.col("availability"), as_int(F.col("rating")).alias("rating"))


def api_books(files: DataFrame) -> DataFrame:
    """Typed records of each store's newest ``api_books.csv``."""
    chosen = store_files(files, "api_books.csv")
    recs = csv_records(chosen, API_BOOKS_COLUMNS).join(chosen.select("file_id", "store"), "file_id")
    return recs.select("store", "title", "author", as_int(F.col("year")).alias("year"),
                       "isbn", "publisher", "language",
                       as_int(F.col("edition_count")).alias("edition_count"))


def landed_sales_snapshots(files: DataFrame) -> DataFrame:
    """Typed records of the newest landed order snapshot per (store, stamp)."""
    e = eligible_files(files).withColumn("snapshot", F.regexp_extract("name", SNAPSHOT_NAME, 1))
    named = (e.where(F.col("snapshot") != "").withColumn("store", path_segment("path", 2)))
    winners = newest_per(named, "store", "snapshot")
    chosen = winners.join(files.select("file_id", "content"), "file_id")
    recs = csv_records(chosen, SALES_COLUMNS).join(
        chosen.select("file_id", "store", "snapshot"), "file_id")
    return recs.select("store", "snapshot", as_long(F.col("id")).alias("order_id"),
                       "book_title", as_int(F.col("quantity")).alias("quantity"),
                       as_double(F.col("price")).alias("price"))


def column_matches(files: DataFrame) -> DataFrame:
    """For each pair of the fifteen columns, the number of distinct values in
    each and in both, estimated.

    All columns are sketched in one pass. A Theta sketch of 2**14 hashes is off
    by under 1% in most cases, and sketches can be intersected, so no pair of
    columns is joined.
    """
    names = sorted(CONSOLIDATED_COLUMNS)
    sketches = consolidated(files).agg(*[F.theta_sketch_agg(c, 14).alias(c) for c in names])

    def pair(a: str, b: str) -> Column:
        return F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                        F.theta_sketch_estimate(a).alias("distinct_a"), F.theta_sketch_estimate(b).alias("distinct_b"),
                        F.theta_sketch_estimate(F.theta_intersection(a, b)).alias("shared"))

    return sketches.select(F.inline(F.array(*[pair(a, b) for a, b in combinations(names, 2)])))
