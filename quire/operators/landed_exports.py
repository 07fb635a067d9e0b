"""Landed files of the transactions export against the export itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import last_segment
from quire.session import stored
from quire.sources.landing import csv_records, newest_per

# transactions_<store>_<yyyymmdd>.csv
EXPORT_NAME = r"^transactions_(.+)_([0-9]{8})\.csv\z"
LINE_COLUMNS = ["id", "product", "price", "quantity", "date"]


def _store_and_day(name: Column) -> list[Column]:
    return [F.regexp_extract(name, EXPORT_NAME, i).alias(c) for i, c in ((1, "store"), (2, "day"))]


def landed_differences(files: DataFrame, txn: DataFrame) -> DataFrame:
    """Distinct lines per store and day that only the newest landed file or only
    the export holds.

    A store is compared from the day of its earliest file on, as older files are
    cleared; a later day without a file counts as an empty file. The list of
    files is written out first: its size is then known, so Spark needn't shuffle
    file contents to pick the newest ones.
    """
    name = last_segment("path")
    named = files.select("file_id", "modified_at", name.alias("name")).where(F.col("name").rlike(EXPORT_NAME))
    newest = stored(newest_per(named, "name").select("file_id", *_store_and_day(F.col("name"))), "newest-exports")
    first_days = newest.groupBy("store").agg(F.min("day").alias("first_day"))

    landed = (csv_records(files.join(newest, "file_id", "left_semi"), LINE_COLUMNS).join(newest, "file_id")
              .select("store", "day", *LINE_COLUMNS, F.lit("landed").alias("found_in")))
    texts = [F.col(c).cast("string") for c in ["txn_id", *LINE_COLUMNS[1:]]]
    exported = (txn.select(*_store_and_day(F.col("source_file")),
                           *[F.when(t != "", t).alias(c) for t, c in zip(texts, LINE_COLUMNS)],
                           F.lit("export").alias("found_in"))
                .join(first_days, "store").where(F.col("day") >= F.col("first_day")).drop("first_day"))
    return (landed.unionByName(exported).groupBy("store", "day", *LINE_COLUMNS)
            .agg(F.min("found_in").alias("found_in"), F.max("found_in").alias("_other"))
            .where(F.col("found_in") == F.col("_other")).drop("_other"))
