"""Counts over the whole corpus, looked up from many rows.

A table of counts grows with the corpus, and a few of its keys stand in most
rows. So keys that hold a given share of all occurrences travel to the rows:
there can't be more of them than one over that share. All other keys are looked
up by a join, in which none of them can be a hot one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_counts(rows: DataFrame, counts: DataFrame, keys: list[str], total: int, most: int) -> DataFrame:
    """``rows`` with the other columns of ``counts``, which has a row for each
    value of ``keys`` with its occurrences in ``count``; null where it has none.

    Keys with more than one in ``most`` of the ``total`` occurrences are
    broadcast, so fewer than ``most`` keys."""
    values = [c for c in counts.columns if c not in keys]
    counted = counts.select(*keys, F.struct(*values).alias("_counted"))
    frequent = F.col("_counted.count") * most > total
    near = rows.join(F.broadcast(counted.where(frequent)), keys, "left")
    rest = near.where("_counted is null").select(*rows.columns).join(counted.where(~frequent), keys, "left")
    return near.where("_counted is not null").unionByName(rest).select(
        *rows.columns, *[F.col("_counted").getField(v).alias(v) for v in values])
