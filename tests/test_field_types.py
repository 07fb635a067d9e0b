"""Fields of search responses, types of landed columns and shared values,
against plain Python."""

import collections
import csv
import datetime as dt
import io
import itertools
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from quire.operators.field_types import landed_column_types, search_field_drift, value_types
from quire.plans import books

KINDS = {frozenset(k.split()): name for k, name in {
    "id product price quantity": "transactions", "id product price quantity date": "transactions",
    "id book_title quantity price": "sales", "title price": "books", "title price availability rating": "books_wide",
    "title author year isbn publisher language edition_count": "api_books"}.items()}


def _table(name, table):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], name, f"{table}.parquet")).to_pylist()


def _inside(value, path=""):
    """Path and type of the values in an object or array, by recursion."""
    below = ((f"{path}.{k}" if path else k, v) for k, v in value.items()) if isinstance(value, dict) else \
        ((f"{path}[]", v) for v in value) if isinstance(value, list) else ()
    for at, inner in below:
        name = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean"}
        yield at, name.get(type(inner), "null")
        yield from _inside(inner, at)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_search_fields_by_month(spark, data):
    counts, first = collections.Counter(), {}
    for r in _table(data, "search_responses"):
        try:
            body = json.loads(r["body"]) if r["status"] == 200 else None
        except (TypeError, ValueError):
            body = None
        if isinstance(body, dict):
            month = r["requested_at"].strftime("%Y-%m")
            for field in set(_inside(body)):
                counts[month, *field] += 1
                first[field] = min(first.get(field, month), month)
    found = books.search_field_drift(spark, os.path.join(os.environ["TEST_DATA_DIR"], data)).collect()
    assert {tuple(r) for r in found} == {(m, p, t, n, first[p, t] == m) for (m, p, t), n in counts.items()}
    assert len(found) == len(counts) > 20


def test_mixed_types_and_odd_keys(spark):
    when = dt.datetime(2024, 3, 1)
    bodies = ['{"a":[1,"x",{"b":null}],"a.b":true,"":{"c":[[]]}}', '{"a":1' + "0" * 900 + ',"a":"last"}', '{"a":', None]
    table = spark.createDataFrame([(when, 200, b) for b in bodies] + [(when, 500, bodies[0])],
                                  "requested_at timestamp, status int, body string")
    found = {(r.path, r.type): r.responses for r in search_field_drift(table).collect()}
    assert found == {("a", "array"): 1, ("a[]", "number"): 1, ("a[]", "string"): 1, ("a[]", "object"): 1, ("a[].b", "null"): 1,
                     ("a.b", "boolean"): 1, ("", "object"): 1, (".c", "array"): 1, (".c[]", "array"): 1, ("a", "string"): 1}
    assert value_types("{}") == set()


def _narrowest(values):
    number = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?")
    if not values:
        return "void"
    if all(number.fullmatch(v) for v in values):
        parts = [v.lstrip("-").partition(".") for v in values]
        scale = max(len(f.rstrip("0")) for _, _, f in parts)
        if not scale:
            most = max(abs(2 * int(v.partition(".")[0]) + 1) for v in values)
            if most < 2**64:
                return "int" if most < 2**32 else "bigint"
        size = scale + max(len(w) for w, _, _ in parts)
        return f"decimal({size},{scale})" if size <= 38 else "string"

    def day(text):
        try:
            return bool(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)) and dt.date.fromisoformat(text)
        except ValueError:
            return False
    return "date" if all(map(day, values)) else "string"


def _landed(rows):
    """Kind, column and values of every landed column, by the standard reader."""
    out = collections.defaultdict(list)
    for r in rows:
        name = r["path"].rpartition("/")[2]
        if not name.endswith(".csv") or name[0] in "_." or not r["length"]:
            continue
        text = r["content"].decode("utf-8", "replace").removeprefix("﻿")
        lines = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
        for k, column in enumerate(lines[0]) if lines else ():
            out[KINDS.get(frozenset(lines[0]), "other"), column] += [x[k] for x in lines[1:] if len(x) > k and x[k]]
    return out


def test_types_do_not_depend_on_files(spark):
    """Made-up columns, one value in each file or all in one."""
    columns = {"i": "1 -2147483648 2016.0", "l": "2147483648 1 -0", "d": "0.50 -12.25 3", "big": "123456789012345678901 1.5",
               "huge": "1" * 39 + " 1 1", "isbn": "0123 1 2", "day": "2024-02-29 2025-01-01 0001-01-01", "no": "2023-02-29 2024-01-01 2024-01-02",
               "plus": "+1 1 1", "exp": "1e5 1 1", "void": ""}
    values = {k: (v.split() + ["", "", ""])[:3] for k, v in columns.items()}
    lines = [",".join(v[k] for v in values.values()) for k in range(3)]
    header = ",".join(values)

    def types(texts):
        rows = [(k, f"landing/a/{k}.csv", len(t), bytearray(t.encode())) for k, t in enumerate(texts)]
        found = landed_column_types(spark.createDataFrame(rows, "file_id long, path string, length long, content binary"))
        return {r.column: (r.kind, r.type, r.values) for r in found.collect()}

    want = {k: ("other", _narrowest([x for x in v if x]), sum(x != "" for x in v)) for k, v in values.items()}
    assert types(["\n".join([header, *lines])]) == types([f"{header}\n{x}\n" for x in lines]) == want
    assert want["big"][1] == "decimal(22,1)" and want["d"][1] == "decimal(4,2)" and want["huge"][1] == "string"
    assert types([]) == {}
