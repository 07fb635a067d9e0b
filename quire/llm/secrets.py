"""Secrets in texts: fixed patterns, and strings that a tokenizer finds odd.

Passwords and keys in assignments, access key ids and long hexadecimal runs
follow patterns. Other keys look random, and a vocabulary learned from ordinary
text needs many tokens for them: words average four characters a token, random
strings under two. Strings that are long, mix letters and digits and have few
characters a token are reported. Digests, UUIDs and what a pattern finds are cut
out first, and what stands beside them is judged by itself.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import prepare

KINDS = ("assign", "access", "hex", "random")
#: Fewer characters a token than this look random.
CHARS_PER_TOKEN = 2.2

_HINTS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Shorter strings aren't judged.
STRING_CHARS = 20
_STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{STRING_CHARS},}}")
#: Digests and UUIDs, which look random but aren't secret.
_HARMLESS = re.compile(
    r"(?<![0-9A-Za-z])(?:sha(?:1|256|384|512)-)?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
    r"|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})(?![0-9A-Za-z])|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_FOUND = "array<struct<kind:string,start:int,end:int>>"


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _looks_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    if not re.search("[0-9]", string) or not re.search("[A-Za-z]", string):
        return False
    # Bounded pieces, since the encoder's time grows faster than a string.
    tokens = sum(len(vocabulary.encode_ordinary(string[k:k + 1000])) for k in range(0, len(string), 1000))
    return len(string) < CHARS_PER_TOKEN * tokens


def _strings(text: str, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Places of long strings between the ``known`` places (sorted), digests and
    UUIDs, without the separators next to those."""
    reach = k = 0
    for run in _STRING.finditer(text):
        first, last = run.span()
        cuts = [m.span() for m in _HARMLESS.finditer(text, first, last)]
        while k < len(known) and known[k][0] < last:
            cuts.append(known[k])
            k += 1
        reach = max(reach, first)  # a known place may reach into the next run
        for start, end in [*sorted(cuts), (last, last)]:
            a = reach + (first < reach < last and not text[reach].isalnum())
            b = start - (a < start < last and not text[start - 1].isalnum())
            if b - a >= STRING_CHARS:
                yield a, b
            reach = max(reach, end)


def find_in_text(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in ``text``, in code points, by start
    and then by kind."""
    found = []
    if any(hint in text.lower() for hint in _HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in found)
    found += [("random", *place) for place in _strings(text, known) if _looks_random(text[slice(*place)], vocabulary)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(path: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(path)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            secrets = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_in_text(t.as_py() or "", vocabulary)]
                       for t in batch.column("text")]
            keep = batch.drop_columns(["text"])
            yield keep.append_column("secrets", pa.array(secrets, kind))
    return scan


def find_secrets(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row
    of ``documents`` (``doc_id``, ``text``; others are ignored).

    Places are code points with exclusive ends. ``vocabulary`` is a file of
    tokens and ranks (default: ``byte_bpe_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names). Null and empty texts hold nothing; repeated rows are
    searched each.
    """
    prepare(documents.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _scan(path), f"doc_id bigint, secrets {_FOUND}")


def secret_report(spark, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the pattern matches, and
    all places."""
    from quire.sources.tables import read_table
    found = find_secrets(read_table(spark, data_dir, "documents"))
    spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.expr(spans.format("filter(secrets, s -> s.kind != 'random')")).cast("binary"), 256).alias("base_sha256"),
        F.expr(spans.format("secrets")).alias("spans"))
