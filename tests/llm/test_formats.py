"""Packing, page text and web archives: round trips on small made-up rows."""

import collections
import hashlib
import io
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from quire.llm import main_text, packing, web_archives
from quire.llm.html_blocks import blocks_of
from quire.llm.token_ids import TokenIds
from quire.session import stored

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, "It's a TEST, isn't it?! 42 3.14", "ΌΣΟΣ Straße İstanbul été K", "a b c\x1cd\x85e",
       "<|endoftext|> end<|startoftext|>", "...!? ,;: \"quoted.\" word-word's", "漢字かな 😀🏽 ‍ x", "\tA\x0bB\x0cC\r\n"]


def test_token_ids_match_the_tokenizer():
    plain = Tokenizer.from_file(VOCABULARY)
    found = TokenIds(VOCABULARY).encode([None if t is None else t.encode() for t in ODD])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [
        plain.encode(t or "", add_special_tokens=False).ids for t in ODD]


def test_best_cuts_are_optimal():
    rng = np.random.default_rng(0)
    for _ in range(20):
        places = np.cumsum(rng.integers(200, 900, 12))
        cost = rng.integers(0, 300, 12)
        best = {0: 0}
        for k, place in enumerate(places):
            best[int(place)] = min(best[p] + packing.SEQUENCE - (int(place) - p) for p in best
                                   if int(place) - p <= packing.SEQUENCE) + int(cost[k])
        cuts = packing.best_cuts(places, cost)
        total, at = 0, 0
        for cut in cuts:
            total += packing.SEQUENCE - (cut - at) + int(cost[list(places).index(cut)])
            at = cut
        assert total == best[int(places[-1])]


def test_packing_round_trip(spark):
    texts = [*ODD, "word " * 5000, "A sentence of some words. " * 700, *(f"text {k}." for k in range(300))]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = packing.pack_documents(table.repartition(2)).collect()
    plain, docs, sequences = Tokenizer.from_file(VOCABULARY), collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids, at = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(docs[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)
    padding = 0
    for own in sequences.values():
        size = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == size
            size += r["length"]
        assert size <= 2048
        padding += 0 if size & (size - 1) == 0 else 2048 - size
    assert padding < 0.01 * sum(r["length"] for r in rows)
    assert packing.pack_documents(table.limit(0)).count() == 0


def test_text_after_open_or_empty_elements_stays():
    page = ('<article><svg width="1"/><p>One</p><div><select><option>Pick</div><p>Two <button>Like</button> three</p>'
            "<section><button>Share</section><!--><p>Four</p><!---><p>Five</p></article>")
    assert [b.text for b in blocks_of(page)] == ["One", "Two three", "Four", "Five"]


def test_blocks_of_broken_pages():
    page = ('<body><nav><a href="/">Home</a></nav><div class="post x"><p>One &amp; <b>two<br>three<p>Four\n five</b></p></div>'
            '<script>var t = "</p>";</script><!-- <p>no</p> --></span><ul><li>a<li>b</ul>end <![x]><style>p{}')
    assert [(b.text, b.path[-1]) for b in blocks_of(page)] == [
        ("Home", "nav"), ("One & two three", "p"), ("Four five", "p"), ("a", "li"), ("b", "li"), ("end", "body")]


def test_main_text(spark):
    page = ("<html><body><nav><a>Menu {0}</a><a>More</a></nav><article><h1>Title {0}</h1><p>A text of some length, number {0}."
            "</p><p>Second part &lt;{0}&gt;.</p></article><div class='comments'><p>First!</p></div><footer>&copy; {0}</footer>")
    rows = [(k, page.format(k)) for k in range(80)] + [(100, None), (101, ""), (0, page.format(0))]
    found = main_text.extract_main_text(spark.createDataFrame([(*r, "old") for r in rows], "page_id long, html string, text string"))
    texts = collections.defaultdict(list)
    for r in found.collect():
        texts[r["page_id"]].append(r["text"])
    for k in range(80):
        want = f"Title {k}\n\nA text of some length, number {k}.\n\nSecond part <{k}>."
        assert texts[k] == [want] * (2 if k == 0 else 1)
    assert texts[100] == texts[101] == [""]
    plain = spark.createDataFrame([(1, "<p>a</p><p>b</p>")], "page_id long, html string")
    assert main_text.extract_main_text(plain).first()["text"] == "a\n\nb"


def test_main_text_of_long_pages_only(spark):
    """A table without any short page is learned from too."""
    menu, notes = ("".join(f"<p>{w} {k}</p>" for k in range(40)) for w in ("Menu", "Comment"))
    body = "".join(f"<p>A longer sentence, number {k}, of the text itself.</p>" for k in range(450))
    page = f"<nav>{menu}</nav><article><h1>Title {{0}}</h1>{body}</article><div class='comments'>{notes}</div>"
    rows = [(k, page.format(k)) for k in range(40)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    for r in found:
        blocks = r["text"].split("\n\n")
        assert sum(b.startswith(("Title", "A longer")) for b in blocks) >= 445
        assert sum(b.startswith(("Menu", "Comment")) for b in blocks) <= 4


def test_quoted_attributes_may_hold_markup():
    page = ("""<article data-x="<b>a</b>" class="post">one</article><nav data-y='<p class="main">'>two</nav>"""
            """<div class="open>three</div><p class="b">four</p>""")
    assert [(b.text, b.path) for b in blocks_of(page)] == [
        ("one", ("article post",)), ("two", ("nav",)), ("three", ("div open",)), ("four", ("p b",))]


def test_all_words_of_a_block_count():
    start = "word " * 100
    one, other = (main_text._vectors(blocks_of(f"<p>{start}{end}</p>"))[0] for end in ("apple", "lemon"))
    assert (one != other).any()


def arc(version, records):
    """An ARC file in memory; addresses may hold spaces."""
    fields = "URL IP-address Archive-date Content-type " + ("" if version == 1 else "Result-code Checksum Location Offset Filename ")
    middle = "" if version == 1 else " 200 - - 0 f.arc"
    block = f"{version} 0 test\n{fields}Archive-length\n\n".encode()
    out = f"filedesc://f.arc 0.0.0.0 20010101 text/plain{middle} {len(block)}\n".encode() + block
    for url, number, body in records:
        content = f"HTTP/1.0 200 OK\r\nContent-Length: {len(body)}\r\nX-Number: {number}\r\n\r\n".encode() + body
        out += f"{url} 192.0.2.7 20010203040506 text/html{middle} {len(content)}\n".encode() + content + b"\n"
    return out


def test_arc_to_warc(spark, tmp_path):
    same, small = b"\r\n\r\n\x00" + b"s" * 2000, b"small"
    files = [[("http://a.example/x y", 1, same), ("http://a.example/2", 2, small), ("http://a.example/3", 3, b"")],
             [("http://b.example/4", 4, same), ("http://b.example/5", 5, small), ("http://b.example/6", 6, b"u" * 1500)]]
    paths = []
    for version, records in enumerate(files, 1):
        path = tmp_path / f"{version}.arc.gz"
        path.write_bytes(web_archives.gzip_member(arc(version, records)))
        paths.append((str(path),))
    warcs = web_archives.convert_arc(spark.createDataFrame(paths, "path string"), "X-Number")
    rows = {r["rank"]: r for r in stored(web_archives.read_warc(warcs, "X-Number"), "warc-test").collect()}
    for url, number, body in files[0] + files[1]:
        r = rows[number]
        assert (r["url"], r["payload_bytes"], r["payload_sha1"], r["date"]) == (
            url, len(body), hashlib.sha1(body).hexdigest(), "2001-02-03T04:05:06Z")
        assert r["record_type"] == ("revisit" if number == 1 else "response")
    assert rows[1]["refers_to_id"] == rows[4]["record_id"] and len({r["record_id"] for r in rows.values()}) == 6
    assert web_archives.convert_arc(spark.createDataFrame([], "path string"), "X-Number").count() == 0


def test_arc_without_http():
    data = b"filedesc://f 0 20010101 text/plain 20\n1 0 t\nURL IP-address Archive-date Content-type Archive-length\n\n"
    head, _, block = data.partition(b"\n")
    data = head.rsplit(b" ", 1)[0] + f" {len(block)}\n".encode() + block + b"dns:a.example 192.0.2.1 20010101000000 text/dns 3\nabc\n"
    record = next(web_archives.read_arc(io.BytesIO(data)))
    assert record.parts() == (b"", b"abc") and b"WARC-Type: resource" in web_archives.warc_record(record, "<urn:uuid:1>", None)
