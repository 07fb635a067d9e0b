"""Tokenizer alignment against a direct comparison of byte ranges."""

import collections
import hashlib
import os

import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer

from quire.llm import tokenizer_alignment


def direct(texts):
    """Rows of the report but for the id, by comparing all byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {t: bytes([b]) for b in range(256) for t in [_letter(b)]}

    def b_bytes(number):
        piece = b_model.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(number) else piece.replace("▁", " ").encode()

    def ranges(ids, content):
        out, at = [], 0
        for number in ids:
            out.append((number, at, at + len(content(number))))
            at = out[-1][2]
        return out

    found, counts = [], collections.Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = {t: b"".join(letters[c] for c in a_model.id_to_token(t)) for t in set(a)}
        if b"".join(a_bytes[t] for t in a) != whole or b"".join(map(b_bytes, b)) != whole:
            a, b = [], []
        a, b = ranges(a, a_bytes.__getitem__), ranges(b, b_bytes)
        links = [(x, y) for x, s, e in a for y, u, v in b if s < v and u < e]
        counts.update(links)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, begin = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(t) for t, s, e in side if begin <= s and e <= end) for side in (a, b)))
            begin = end
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    highest = collections.defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [(a, b, groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for a, b, groups, links, digest in found]


def _letter(byte):
    from tokenizers.pre_tokenizers import ByteLevel as Letters
    if byte < 128:
        return Letters(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(byte))[0][0]
    lead, letter = (0xC2, byte) if byte < 0xC0 else (byte, None)
    if letter is not None:
        return Letters(add_prefix_space=False, use_regex=False).pre_tokenize_str(bytes([lead, letter]).decode())[0][0][1]
    return chr(byte)  # lead bytes are printable in Latin-1


def test_report_equals_direct_comparison(spark, monkeypatch, odd):
    monkeypatch.setattr(tokenizer_alignment, "FREQUENT_PAIRS", 50)
    table = pq.read_table(os.path.join(odd, "documents.parquet")).to_pydict()
    short = [(i, t) for i, t in zip(table["doc_id"], table["text"], strict=True) if len(t or "") < 900][:150]
    rows = short + [(-k, t) for k, t in enumerate([
        None, "", " ", "a  b \n\n c\t", "a▁b", "<|endoftext|> <s> <0x41> <unk>", "é中\U0001f600 ؀x'll", "x" * 300])]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr("quire.sources.tables.read_table", lambda *_: own)
    report = tokenizer_alignment.alignment_report(spark, odd)
    assert report.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = report.collect()
    want = [(i, *r) for (i, _), r in zip(rows, direct([t for _, t in rows]), strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_long_texts_and_other_columns(spark):
    """Long texts are merged at several places at once, with the same result."""
    text = "Some words, and some more-or-less odd ones: éè 123456. " * 600
    table = spark.createDataFrame([(1, text, "x", 2), (1, text, "x", 2)], "doc_id long, text string, alignment string, row int")
    rows = tokenizer_alignment.align_tokenizers(table).collect()
    assert [r["row"] for r in rows] == [2, 2] and rows[0] == rows[1]
    assert rows[0]["alignment"]["n_links"] == rows[0]["alignment"]["n_a"] + rows[0]["alignment"]["n_b"] - rows[0]["alignment"]["n_groups"]
    whole, tokens = tokenizer_alignment.PART, rows[0]["alignment"]["n_a"]
    assert tokens > 4 * whole
    flat = table.limit(0)
    assert tokenizer_alignment.weigh_links(tokenizer_alignment.align_tokenizers(flat).select("row", "alignment.links")).count() == 0
