"""Alignment of two tokenizers' tokens over the same texts.

Two tokens are linked where their bytes overlap. Where tokens of both end at
the same byte, a text is cut into groups. All documents of a batch are merged
in lockstep: one vector holds where each stands in its tokens of A and of B,
and every step links the tokens there, cuts where both end, and moves on
whichever ends first. Finished documents leave the vector. Long documents
stand in it at several places, ``PART`` tokens apart.

A is a byte-level BPE whose ids follow the order of its merges, B a
sentencepiece model with byte fallback that puts a space before a text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.corpus_counts import with_counts
from quire.llm.shingles import chunks
from quire.session import prepare, stored

#: Tokens of A that one place in the vector goes through, at most.
PART = 256
#: Pairs of ids that are broadcast with their counts, at most.
FREQUENT_PAIRS = 50_000

ALIGNMENT = ("struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, "
             "links: array<struct<a: int, b: int, n: int>>>")

#: How A splits a text before its merges.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level(path: str) -> dict[bytes, int]:
    """Bytes and ids of the tokens in a tokenizer file that writes printable
    bytes as themselves and the others as characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(value[c] for c in token): number
            for token, number in content["model"]["vocab"].items() if token not in special}


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and the ids as text."""

    def __init__(self, a_file: str, b_file: str):
        ranks = _byte_level(a_file)
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.a_bytes[number] = token
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                        for k, p in enumerate(pieces)]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # A token of A is written with "," or, as its group's last, "|"; one of B with "," or ";".
        self.written = [b"%d%c" % (k, end) for n, ends in ((len(self.a_bytes), b",|"), (len(pieces), b",;"))
                        for k in range(n) for end in ends]

    def encode(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by A and by B; none where the tokens' bytes aren't
        those of the text after a space."""
        plain = [t.decode() for t in texts]
        a = [self.a.encode_ordinary(f" {t}") if t else [] for t in plain]
        b = self.b.encode(plain, num_threads=1)
        for k, text in enumerate(texts):
            whole = b" " + text
            if (not text or b"".join([self.a_bytes[t] for t in a[k]]) != whole
                    or b"".join([self.b_bytes[t] for t in b[k]]) != whole):
                a[k], b[k] = [], []
        return a, b


@lru_cache(1)
def _pair(a_file: str, b_file: str) -> TokenizerPair:
    """The one pair of a Python worker, which its tasks share."""
    return TokenizerPair(a_file, b_file)


def linked(a_ends: np.ndarray, b_ends: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens that end at the bytes ``a_ends`` and ``b_ends``:
    the token of A, that of B, and whether both end there. ``begins`` are the
    first tokens of A of each document; documents lie end to end."""
    parts = np.union1d(begins[begins < len(a_ends)], np.arange(0, len(a_ends), PART))
    i, stop = parts.copy(), np.append(parts[1:], len(a_ends))[:len(parts)]
    j = np.searchsorted(b_ends, np.append(0, a_ends)[parts], side="right")
    room = stop - i + np.append(j[1:], len(b_ends))[:len(j)] - j + 1
    place = np.append(0, np.cumsum(room)[:-1])[:len(parts)]
    a, b = np.full(room.sum(), -1), np.empty(room.sum(), np.int64)
    cut = np.zeros(room.sum(), bool)
    while len(i):
        a[place], b[place] = i, j
        ahead = a_ends[i] - b_ends[j]
        cut[place] = ahead == 0
        i = i + (ahead <= 0)
        j = j + (ahead >= 0)
        place = place + 1
        open_ = i < stop
        if not open_.all():
            i, j, stop, place = i[open_], j[open_], stop[open_], place[open_]
    used = a >= 0
    return a[used], b[used], cut[used]


def _aligned(pair: TokenizerPair, texts: list[bytes]) -> pa.Array:
    """The column ``ALIGNMENT`` of some texts."""
    a_ids, b_ids = pair.encode(texts)
    n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (a_ids, b_ids))
    a, b = (np.array([t for x in ids for t in x], np.int64) for ids in (a_ids, b_ids))
    a_until, b_until = np.cumsum(n_a), np.cumsum(n_b)
    left, right, cut = linked(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]), a_until - n_a)
    owner = np.searchsorted(a_until, left, side="right")

    # The text of a group: its ids by A, then those by B.
    a_last, b_last = left[cut], right[cut]
    text = np.empty(len(a) + len(b), np.int64)
    a_group = np.searchsorted(a_last, np.arange(len(a)))
    b_group = np.searchsorted(b_last, np.arange(len(b)))
    a_code, b_code = 2 * a, 2 * (b + len(pair.a_bytes))
    a_code[a_last] += 1
    b_code[b_last] += 1
    text[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a_code
    text[np.arange(len(b)) + (a_last + 1)[b_group]] = b_code
    written, codes, at, groups = pair.written, text.tolist(), 0, []
    for size in (n_a + n_b).tolist():
        groups.append(b"".join([written[c] for c in codes[at:at + size]])[:-1])
        at += size

    key = (owner * len(pair.a_bytes) + a[left]) * len(pair.b_bytes) + b[right]
    key, times = np.unique(key, return_counts=True)
    rest, b_id = np.divmod(key, len(pair.b_bytes))
    document, a_id = np.divmod(rest, len(pair.a_bytes))
    links = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(document, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(v, pa.int32()) for v in (a_id, b_id, times)], ["a", "b", "n"]))
    counts = [n_a, n_b, np.bincount(owner[cut], minlength=len(texts)), np.bincount(owner, minlength=len(texts))]
    return pa.StructArray.from_arrays(
        [*(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.binary()).cast(pa.string()), links],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def align_tokenizers(documents: DataFrame, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """``documents`` with ``alignment``, for every row's whole ``text`` after a
    space, by two tokenizer files (default: ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names).

    It holds the numbers of tokens (``n_a``, ``n_b``), groups and links, the
    ``groups`` as text (``a1,a2|b1;a3|b2,b3``, ids in their order) and the
    distinct ``links`` between ids, each with how often the text has it. Null
    and empty texts, and those whose tokens don't give back their bytes, have no
    tokens. Strings of special tokens are plain text. Repeated rows are aligned
    each; a column already named ``alignment`` is replaced.
    """
    prepare(documents.sparkSession)
    a_file = a_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_file = b_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def align(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = _pair(a_file, b_file)
        for texts in columns:
            yield pa.concat_arrays([_aligned(pair, c) for c in chunks(t.as_py() for t in texts)] or [_aligned(pair, [])])

    return documents.withColumn("alignment", F.arrow_udf(align, ALIGNMENT)(F.col("text").cast("binary")))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (with a column ``links`` as in :func:`align_tokenizers`)
    with how usual its links are in all rows together.

    A pair's count is how many links hold it. ``count_sum`` adds the counts of
    a row's links; ``n_best`` is how many of them have the highest count that
    their id of B has with any id of A. Rows without links have zeros. Columns
    of these names are replaced."""
    rows = stored(aligned.select(F.struct("*").alias("aligned"), F.monotonically_increasing_id().alias("row")), "aligned")
    links = rows.select("row", F.explode("aligned.links").alias("link")).select("row", "link.*")
    pairs = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = stored(pairs.withColumn("highest", F.max("count").over(Window.partitionBy("b"))), "linked-ids")
    total = counts.agg(F.sum("count")).first()[0] or 0
    weighed = with_counts(links, counts, ["a", "b"], total, FREQUENT_PAIRS).groupBy("row").agg(
        F.sum(F.when(F.col("count") == F.col("highest"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    own = [c for c in aligned.columns if c not in ("n_best", "count_sum")]
    return rows.join(weighed, "row", "left").select(
        *[F.col("aligned").getField(c).alias(c) for c in own],
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"))


def alignment_report(spark, data_dir: str) -> DataFrame:
    """Tokens, groups and links of every document, and how usual the links are."""
    from quire.sources.tables import read_table
    aligned = align_tokenizers(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    groups = F.col("alignment.groups")
    found = aligned.select("doc_id", *[f"alignment.{c}" for c in ("n_a", "n_b", "n_groups", "n_links", "links")],
                           F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"))
    return weigh_links(found).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
