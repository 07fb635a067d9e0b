"""Landing folder: CSV rules, consolidation, inventory, publishing and the
raw archive, on small made-up file listings."""

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from quire.sources import landing

T0 = dt.datetime(2024, 1, 1)


def _files(spark, entries):
    rows = [(i + 1, path, T0 + dt.timedelta(days=i), len(body), bytearray(body))
            for i, (path, body) in enumerate(entries)]
    return spark.createDataFrame(
        rows, "file_id bigint, path string, modified_at timestamp, length bigint, content binary")


# Made-up landed files covering the CSV quirks of the landing zone.
ENTRIES = [
    ("landing/st1/2024-01-01/books.csv",
     '\ufefftitle,price\r\n"Tom, ""the"" cat",9.5\r\n"Two\nlines",NA\r\n  spaced  ,3'.encode()),
    ("landing/st1/2024-01-02/data.csv", b"id,quantity,price,product\n1,2,3.5,pen\n\n2,,4,\n"),
    ("landing/st1/2024-01-03/blank.csv", b"\n"),
    ("landing/st1/2024-01-04/zero.csv", b""),
    ("landing/st1/2024-01-05/b.CSV", b"title,price\nx,1\n"),
    ("landing/st1/2024-01-06/_hidden.csv", b"title,price\nx,1\n"),
    ("landing/st1/2024-01-07/.~lock.books.csv", b"lock"),
    ("landing/st1/2024-01-08/api_books.csv",
     b"title,author,year,isbn,publisher,language,edition_count\n"
     b'Book,"Doe, Jane",2016.0,0123456789,,"eng, fre",3\n'),
    ("landing/st2/2024-01-09/books.csv", b"title,price,availability,rating\nA,12d,In stock,4\n"),
    ("landing/st2/2024-01-10/sales_20240101_120000.csv", b"id,book_title,quantity,price\n7,T ,2,1.5\n"),
]


def test_consolidated_aligns_by_name(spark):
    got = landing.consolidated(_files(spark, ENTRIES)).orderBy("file_id", "record").collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_id, []).append(r)
    assert sorted(by_file) == [1, 2, 8, 9, 10]
    assert [(r.record, r.title, r.price) for r in by_file[1]] == [
        (1, 'Tom, "the" cat', "9.5"), (2, "Two\nlines", "NA"), (3, "  spaced  ", "3")]
    assert [(r.id, r.quantity, r.price, r.product) for r in by_file[2]] == [
        ("1", "2", "3.5", "pen"), ("2", None, "4", None)]


def test_inventory_kinds_and_counts(spark):
    inv = {r.file_id: r for r in landing.inventory(_files(spark, ENTRIES)).collect()}
    assert (inv[1].eligible, inv[1].header, inv[1].kind, inv[1].records) == (True, "title,price", "books", 3)
    assert (inv[2].kind, inv[2].records) == ("transactions", 2)
    assert (inv[3].header, inv[3].kind, inv[3].records) == ("", "blank", 0)
    for fid in (4, 5, 6, 7):
        assert (inv[fid].eligible, inv[fid].kind, inv[fid].records) == (False, None, None)
    assert inv[8].kind == "api_books" and inv[9].kind == "books_wide" and inv[10].kind == "sales"
