"""How often to fetch each catalogue page, from how often it has changed.

Pages are taken to change at a steady rate of their own. A page that changes all
the time isn't worth its fetches, one that hardly changes needs few; what lies
between gets most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.sequence import previous_id
from quire.session import prepare, stored
from quire.sources.listing import cards

#: Gaps between fetches, and rates, are put together in bands this wide. What
#: is known of a page or of all rates stays small, and no result is off by 0.1%.
GAP_BAND, RATE_BAND = 5e-4, 1e-4
STEPS = 80

PLAN = "struct<fetches_per_day: double, freshness: double>"


def change_rates(page: np.ndarray, gap: np.ndarray, times: np.ndarray, unchanged: np.ndarray) -> np.ndarray:
    """The likeliest changes a day of some pages, given a changed and an
    unchanged day besides. ``page``, ``gap`` and ``times``: after how many days
    which page had changed, and how often; ``unchanged``: days of each page
    over which it hadn't."""
    low = np.log1p(1 / (1 + unchanged))
    high = 1.0 + np.bincount(page, times, len(unchanged))
    for _ in range(STEPS):
        rate = np.sqrt(low * high)
        seen = np.bincount(page, times * gap / np.expm1(np.minimum(rate[page] * gap, 700)), len(unchanged))
        more = 1 / np.expm1(np.minimum(rate, 700)) + seen > 1 + unchanged
        low, high = np.where(more, rate, low), np.where(more, high, rate)
    return np.sqrt(low * high)


def _changes_between(worth: np.ndarray) -> np.ndarray:
    """Changes between two fetches of a page at which one more fetch is worth
    that much, from 0 to 1; infinity for 1 and more."""
    low, high = np.full(len(worth), 1e-9), np.full(len(worth), 700.0)
    for _ in range(STEPS):
        x = np.sqrt(low * high)
        # Of 1 - (1 + x) / e^x, in a form that is exact for small x too.
        less = -np.expm1(-x) - x * np.exp(-x) < worth
        low, high = np.where(less, x, low), np.where(less, high, x)
    return np.where(worth < 1, np.sqrt(low * high), np.inf)


def price_of_a_fetch(rates: np.ndarray, pages: np.ndarray) -> float:
    """What one more fetch must add to be made, so that there is one a day for
    each page on average. ``pages`` have each of the ``rates``."""
    low, high = 1e-12 / rates.max(), 1 / rates.min()
    for _ in range(STEPS):
        price = np.sqrt(low * high)
        spent = (pages * rates / _changes_between(price * rates)).sum()
        low, high = (price, high) if spent > pages.sum() else (low, price)
    return float(np.sqrt(low * high))


def _rates(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for changed, unchanged in columns:
        bands = changed.flatten()
        page = np.repeat(np.arange(len(changed)), changed.value_lengths().to_numpy(zero_copy_only=False))
        gap, times = (bands.field(k).to_numpy(zero_copy_only=False) for k in ("gap", "times"))
        yield pa.array(change_rates(page, gap, times, unchanged.to_numpy(zero_copy_only=False)))


def _planned(price: float):
    def plan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rates in columns:
            rate = rates.to_numpy(zero_copy_only=False)
            between = _changes_between(price * rate)
            yield pa.StructArray.from_arrays([pa.array(rate / between), pa.array(-np.expm1(-between) / between)],
                                             ["fetches_per_day", "freshness"])
    return plan


def refetch_plan(pages: DataFrame) -> DataFrame:
    """Per url with a usable fetch: ``changes_per_day`` of its card prices,
    ``fetches_per_day`` that keep the catalogue as fresh as one daily fetch for
    each page can, and ``freshness``, the share of time its copy is current.

    Fetches are compared with the one before, paired by day, so a page with
    very many of them is no hot key. Rates are put in narrow bands to find what
    a fetch must be worth; there are few bands, however many pages.
    """
    prepare(pages.sparkSession)
    prices = F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("pos", "price"))), lambda c: F.coalesce(c["price"], F.lit(-1.0))))
    seen = cards(pages).groupBy("page_id").agg(F.xxhash64(prices).alias("prices"))
    fetches = stored(pages.select("page_id", "url", "fetched_at").join(seen, "page_id"), "page-prices")
    before = fetches.select(F.col("page_id").alias("previous_id"), F.col("fetched_at").alias("earlier"), F.col("prices").alias("old"))
    gap = (F.unix_micros(F.col("fetched_at").cast("timestamp")) - F.unix_micros(F.col("earlier").cast("timestamp"))) / 86_400e6
    pairs = (previous_id(fetches.select("page_id", "url", "fetched_at"), ["url"], "fetched_at", "page_id")
             .join(fetches.select("page_id", "prices"), "page_id").join(before, "previous_id")
             .select("url", gap.alias("gap"), (F.col("prices") != F.col("old")).alias("changed")).where("gap > 0"))
    banded = pairs.groupBy("url", "changed", F.when(F.col("changed"), F.floor(F.log("gap") / GAP_BAND)).alias("band")).agg(
        F.avg("gap").alias("gap"), F.count(F.lit(1)).cast("double").alias("times"))
    known = banded.groupBy("url").agg(
        F.collect_list(F.when(F.col("changed"), F.struct("gap", "times"))).alias("changed"),
        F.sum(F.when(~F.col("changed"), F.col("gap") * F.col("times")).otherwise(0.0)).alias("unchanged"))
    none = F.array().cast("array<struct<gap:double,times:double>>")
    rates = stored(fetches.select("url").distinct().join(known, "url", "left").select(
        "url", F.arrow_udf(_rates, "double")(F.coalesce("changed", none), F.coalesce("unchanged", F.lit(0.0))).alias("changes_per_day")),
        "change-rates")
    bands = rates.groupBy(F.floor(F.log("changes_per_day") / RATE_BAND)).agg(
        F.avg("changes_per_day").alias("rate"), F.count(F.lit(1)).alias("pages")).collect()
    price = price_of_a_fetch(*(np.array([b[k] for b in bands], float) for k in ("rate", "pages"))) if bands else 1.0
    return (rates.withColumn("plan", F.arrow_udf(_planned(price), PLAN)("changes_per_day"))
            .select("url", "changes_per_day", "plan.fetches_per_day", "plan.freshness"))
