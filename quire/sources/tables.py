"""Readers for the shop's raw tables, stored as one Parquet dataset each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire.session import prepare

TXN_COLUMNS = ["txn_id", "product", "price", "quantity", "date",
               "source_file", "line_no", "landed_at"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    prepare(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
