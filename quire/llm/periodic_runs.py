"""Periodic runs: stretches of a text where the same words come again and again.

A run is a stretch of words in which words a period apart are equal, at least
two periods and ``LEAST_WORDS`` words long, and as long as it can be. Texts are
compressed by Re-Pair, which replaces repeated pairs of neighbours by new
symbols until no pair repeats. Each run then crosses the boundary between the
two parts of some symbol, or one between the symbols that are left. The runs
across a symbol's boundary are computed once and carried to all places where
the symbol stands; of overlapping runs with one period the longest stay.

Words are anything but ASCII white space. A batch of texts is handled at once,
each with words of its own, so that nothing is equal across texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.shingles import chunks
from quire.session import prepare

LEAST_WORDS = 12
#: Words in the shortest blocks looked up. A run across a boundary has equal
#: words on six places or more around it, so on three at one side.
BLOCK = 3

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _grammar(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair on ``ids``. Each round replaces every repeated pair that doesn't
    overlap a more frequent one.

    Returns the boundaries that no symbol covers, the rules (first place, words
    of the left part, words in all) and where symbols stand (rule, place)."""
    symbol, place, size = ids.astype(np.int64), np.arange(len(ids)), np.ones(len(ids), np.int64)
    joined = np.arange(len(ids)) < len(ids) - 1
    most, fresh, n_rules = 2 * len(ids) + 2, int(ids.max(initial=0)) + 1, 0
    open_ends, rules, stands = [], [np.empty((0, 3), np.int64)], [np.empty((0, 2), np.int64)]
    while joined.any():
        at = np.flatnonzero(joined)
        pairs, number, times = np.unique(symbol[at] * most + symbol[at + 1], return_inverse=True, return_counts=True)
        again = times[number] > 1
        # A pair that stands once stays so, whatever its parts grow into.
        open_ends.append(place[at[~again] + 1])
        joined[at[~again]] = False
        rank = np.empty(len(pairs), np.int64)
        rank[np.argsort(times, kind="stable")] = np.arange(1, len(pairs) + 1)
        weight = np.zeros(len(symbol) + 1, np.int64)
        weight[at[again]] = rank[number[again]]
        # Equal neighbours in ``weight`` are one symbol in a row: every other pair is taken.
        begins = np.flatnonzero(np.diff(weight, prepend=-1))
        own = weight[begins]
        best = (own > np.append(0, own[:-1])) & (own > np.append(own[1:], 0))
        lengths = np.diff(begins, append=len(weight))
        taken = np.flatnonzero(np.repeat(best, lengths) & ((np.arange(len(weight)) - np.repeat(begins, lengths)) % 2 == 0))
        if len(taken):
            _, first, rule = np.unique(weight[taken], return_index=True, return_inverse=True)
            lead = taken[first]
            rules.append(np.stack([place[lead], size[lead], size[lead] + size[lead + 1]], 1))
            stands.append(np.stack([n_rules + rule, place[taken]], 1))
            symbol[taken] = fresh + rule
            size[taken] += size[taken + 1]
            joined[taken] = joined[taken + 1]
            joined[taken + 1] = False
            fresh, n_rules = fresh + len(first), n_rules + len(first)
            gone = np.zeros(len(symbol), bool)
            gone[taken + 1] = True
            symbol, place, size, joined = (x[~gone] for x in (symbol, place, size, joined))
        live = joined | np.append(False, joined[:-1])
        symbol, place, size, joined = (x[live] for x in (symbol, place, size, joined))
    return np.concatenate([np.empty(0, np.int64), *open_ends]), np.concatenate(rules), np.concatenate(stands)


def _block_names(ids: np.ndarray) -> list[np.ndarray]:
    """For blocks of ``BLOCK`` words, twice as many, and so on, as long as any
    repeats: a number for the block at each place. Equal blocks have equal
    numbers, under ``len(ids)``; blocks that stand once have greater ones."""
    n = len(ids)

    def named(one: np.ndarray, other: np.ndarray, shift: int) -> np.ndarray:
        out = np.arange(n, 2 * n)
        at = np.flatnonzero((one[:n - shift] < n) & (other[shift:] < n))
        _, number, times = np.unique(one[at] * n + other[at + shift], return_inverse=True, return_counts=True)
        out[at] = np.where(times[number] > 1, number, out[at])
        return out

    ids = ids.astype(np.int64)
    names, size = [named(named(ids, ids, 1), ids, 2)] if n > BLOCK else [], BLOCK
    while names and (names[-1] < n).any():
        if 2 * size >= n:
            return names
        names.append(named(names[-1], names[-1], size))
        size *= 2
    return names[:-1]


def _across(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Stretches with a period across boundaries. ``bounds``: boundary, and
    begin and end of the words around it that count. Returns rows of the row in
    ``bounds``, start, end and period; a stretch's multiple periods come too."""
    n, names, found = len(ids), _block_names(ids), [np.empty((0, 4), np.int64)]
    for k, name in enumerate(names):
        size = BLOCK << k
        places = np.flatnonzero(name < n)
        known = np.sort(name[places] * n + places)
        which = np.tile(np.arange(len(bounds)), 2)
        block = np.concatenate([bounds[:, 0], bounds[:, 0] - size])
        low, high = bounds[which, 1], bounds[which, 2] - size
        own = np.flatnonzero((block >= low) & (block <= high))
        own = own[name[block[own]] < n]
        which, block, low, high = which[own], block[own], low[own], high[own]
        # The same block again, between two and four times its length away (from one word for the shortest).
        near, far = (1 if k == 0 else 2 * size), 4 * size - 1
        for left, right in ((np.maximum(low, block - far), block - near), (block + near, np.minimum(high, block + far))):
            some = np.flatnonzero(left <= right)
            key = name[block[some]] * n
            begin, end = np.searchsorted(known, key + left[some]), np.searchsorted(known, key + right[some], side="right")
            times = end - begin
            each = np.repeat(some, times)
            other = known[np.repeat(begin - np.append(0, np.cumsum(times)[:-1]), times) + np.arange(len(each))] % n
            start, period = np.minimum(block[each], other), np.abs(block[each] - other)
            found.append(_extended(ids, names, which[each], start, start + size, period, bounds))
    return np.unique(np.concatenate(found), axis=0)


def _extended(ids: np.ndarray, names: list[np.ndarray], which: np.ndarray, start: np.ndarray, end: np.ndarray,
              period: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Stretches with equal words ``period`` apart from ``start`` to ``end``,
    made as long as possible; those that are runs."""
    low, high = bounds[which, 1], bounds[which, 2]
    for size, name in [*((BLOCK << k, names[k]) for k in reversed(range(len(names)))), (1, ids), (1, ids)]:
        fits = np.flatnonzero(end + period + size <= high)
        end[fits] += size * (name[end[fits]] == name[end[fits] + period[fits]])
        fits = np.flatnonzero(start - size >= low)
        start[fits] -= size * (name[start[fits] - size] == name[start[fits] - size + period[fits]])
    end = end + period
    long = end - start >= np.maximum(LEAST_WORDS, 2 * period)
    return np.stack([which, start, end, period], 1)[long]


def periodic_runs(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The runs of texts laid end to end: rows of start, end and smallest
    period, by start and then period. ``ids`` number the words, each text's
    apart from others'; ``ends`` are the ends of the texts."""
    open_ends, rules, stands = _grammar(ids)
    open_ends = np.setdiff1d(open_ends, ends)
    text = np.searchsorted(ends, open_ends, side="right")
    around = np.stack([open_ends, np.append(0, ends)[text], ends[text]], 1)
    long = np.flatnonzero(rules[:, 2] >= LEAST_WORDS)
    inside = np.stack([rules[long, 0] + rules[long, 1], rules[long, 0], rules[long, 0] + rules[long, 2]], 1)
    found = _across(ids, np.concatenate([inside, around]))

    own, direct = found[found[:, 0] < len(long)], found[found[:, 0] >= len(long), 1:]
    stands = stands[np.argsort(stands[:, 0], kind="stable")]
    rule = long[own[:, 0]]
    begin, end = np.searchsorted(stands[:, 0], rule), np.searchsorted(stands[:, 0], rule, side="right")
    times = end - begin
    moved = stands[np.repeat(begin - np.append(0, np.cumsum(times)[:-1])[:len(begin)], times) + np.arange(times.sum()), 1]
    shift = moved - np.repeat(rules[rule, 0], times)
    carried = np.repeat(own[:, 1:], times, axis=0)
    carried[:, :2] += shift[:, None]

    runs = np.concatenate([direct, carried])
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 2] * (len(ids) + 1) + runs[:, 1]
    runs = runs[reach > np.append(-1, np.maximum.accumulate(reach)[:-1])[:len(reach)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _found(texts: list[bytes]) -> pa.Array:
    """The column ``FOUND`` of some texts."""
    number, words, ids, sizes = count(), [], [], []
    for text in texts:
        own = text.split()
        numbers = defaultdict(number.__next__)
        ids += [numbers[w] for w in own]
        words.append(own)
        sizes.append(len(own))
    ends = np.cumsum(sizes)
    runs = periodic_runs(np.array(ids, np.int64), ends)
    dropped = np.zeros(len(ids) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    text = np.searchsorted(ends, runs[:, 0], side="right")
    with_runs, begins = set(text.tolist()), ends - sizes
    collapsed = [b" ".join(compress(own, kept[begins[k]:ends[k]].tolist()) if k in with_runs else own)
                 for k, own in enumerate(words)]
    fields = {"start": runs[:, 0] - begins[text], "length": runs[:, 1] - runs[:, 0], "period": runs[:, 2]}
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields)))
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def _search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        yield pa.concat_arrays([_found(chunk) for chunk in chunks(t.as_py() for t in texts)] or [_found([])])


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``, for every row's whole
    ``text``.

    ``runs`` lists the runs by start and then period: ``start`` (number of the
    first word, from 0), ``length`` and smallest ``period`` in words.
    ``collapsed`` is the text's words joined by single spaces, without those
    that a run repeats after its first period. Null and empty texts have no
    runs and an empty ``collapsed``. Repeated rows are searched each; columns
    already named ``runs`` or ``collapsed`` are replaced, others stay.
    """
    prepare(documents.sparkSession)
    found = F.arrow_udf(_search, FOUND)(F.col("text").cast("binary"))
    own = [F.col(f"`{c}`") for c in documents.columns if c not in ("runs", "collapsed")]
    return (documents.select(F.struct(*own).alias("_document"), found.alias("_found"))
            .select("_document.*", "_found.runs", "_found.collapsed"))
