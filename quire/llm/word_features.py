"""Words and word starts of texts as hashed features, a batch at a time.

Inflected languages hide a word behind many endings, so the first few bytes
of a word count as features beside the whole word. Words are runs of ASCII
letters and characters beyond ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from quire.llm.shingles import byte_sums, chunks, mix, parts

STARTS = (3, 4, 5, 6, 8)
BITS = 22

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_features(texts: Iterable[bytes | None], wanted: np.ndarray | None = None,
                  lengths: tuple[int, ...] = STARTS) -> Iterator[np.ndarray]:
    """For each UTF-8 text its distinct features, sorted numbers under
    ``1 << BITS``: its words and their starts of the given lengths. With
    ``wanted`` (a flag for each number) only those."""
    for chunk in chunks(texts):
        data = np.frombuffer(b"\n".join(chunk) + b"\n", np.uint8)
        text_ends = np.cumsum([len(t) + 1 for t in chunk])
        found = []
        for begin, part in parts(data, ~_LETTER):
            edges = np.flatnonzero(np.diff(_LETTER[part], prepend=False, append=False))
            starts, ends = edges[::2], edges[1::2]
            sums, down = byte_sums(part)
            owner = np.searchsorted(text_ends, starts + begin, side="right")
            for long in (*lengths, None):
                own = slice(None) if long is None else ends - starts > long
                at = starts[own]
                end = ends[own] if long is None else at + long
                number = mix((sums[end] - sums[at]) * down[at] + np.uint64(long or 0)) >> np.uint64(64 - BITS)
                place = owner[own]
                if wanted is not None:
                    kept = wanted[number]
                    number, place = number[kept], place[kept]
                found.append((place.astype(np.uint64) << np.uint64(BITS)) | number)
        both = np.unique(np.concatenate(found))
        cuts = np.searchsorted(both, np.arange(len(chunk) + 1, dtype=np.uint64) << np.uint64(BITS))
        both &= np.uint64((1 << BITS) - 1)
        for k in range(len(chunk)):
            yield both[cuts[k]:cuts[k + 1]].astype(np.uint32)
