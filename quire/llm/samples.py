"""Labelled rows to learn from: which ones, and how many."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int):
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, label: str, held_out, most: int) -> DataFrame:
    """At most ``most`` rows (``doc_id``, ``label`` 0 or 1), one for each
    document, without those ``held_out``; null ids and labels are left out.
    Those with the least hashes of their ids are taken, so the same come again."""
    own = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out)
           .groupBy("doc_id").agg(F.max((F.col(label) != 0).cast("int")).alias("label")))
    return own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
