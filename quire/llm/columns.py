"""Keeping a table's own columns out of the way of working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrapped(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all columns but ``text`` in ``_document``,
    where no name can clash."""
    own = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    return documents.select(F.struct(*own).alias("_document"), "doc_id", "text")


def unwrapped(found: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The ``columns`` that :func:`wrapped` put away, with those in ``new``
    replaced."""
    return found.select(*[
        new[c].alias(c) if c in new else F.col("text") if c == "text" else F.col("_document").getField(c).alias(c)
        for c in columns])
