"""Which fields and types data comes with: search responses by month, and the
columns of landed files."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.arrow import record_batches
from quire.session import prepare, spread
from quire.sources.landing import column_values
from quire.sources.search import is_json_object

_FIELDS = pa.schema([("month", pa.string()), ("path", pa.string()), ("type", pa.string()), ("responses", pa.int64())])
_JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def value_types(body: str) -> set[tuple[str, str]]:
    """Path and type of every value inside a JSON object. A path joins the keys
    with '.' and has '[]' for each array. Numbers aren't read, however long."""
    found, waiting = set(), [(None, json.loads(body, strict=False, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0))]
    while waiting:
        path, value = waiting.pop()
        if path is not None:
            found.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(k if path is None else f"{path}.{k}", v) for k, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", v) for v in value]
    return found


def _monthly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for month, body in zip(batch.column("month").to_pylist(), batch.column("body"), strict=True):
            counts.update((month, *field) for field in value_types(body.as_py()))
        yield from record_batches(((*field, n) for field, n in counts.items()), _FIELDS)


def search_field_drift(responses: DataFrame) -> DataFrame:
    """Per month, path and type: in how many complete responses the search
    service returned such a value, and whether no earlier month had one.

    Types are those of the values themselves, so a field that changes its type
    shows twice; a common schema of all bodies would hide that. Tasks send one
    row for each month and field, not one for each value.
    """
    prepare(responses.sparkSession)
    complete = spread(responses).where((F.col("status") == 200) & is_json_object(F.col("body")))
    fields = complete.select(F.date_format("requested_at", "yyyy-MM").alias("month"), "body").mapInArrow(
        _monthly, "month string, path string, type string, responses bigint")
    monthly = fields.groupBy("month", "path", "type").agg(F.sum("responses").alias("responses"))
    return monthly.withColumn("is_new", F.col("month") == F.min("month").over(Window.partitionBy("path", "type")))


def landed_column_types(files: DataFrame) -> DataFrame:
    """Per kind of landed file and header name, the narrowest type that holds
    all its non-empty values as written, and their number.

    Types, narrowest first: void (no values), int, bigint, decimal(p,s), date,
    string. Numbers have no needless leading zeros, so ISBNs stay text. What is
    gathered of the values are counts, maxima and whether all have a property,
    so any split of files and rows over tasks gives the same types.
    """
    value = F.col("value")
    number = value.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z")
    whole_part = F.substring_index(value, ".", 1)
    fraction = F.when(F.contains(value, F.lit(".")), F.rtrim(F.substring_index(value, ".", -1), F.lit("0"))).otherwise("")
    long = F.when(number & (fraction == ""), whole_part.try_cast("bigint"))
    day = value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    facts = column_values(files).select(
        "kind", "column", "value", number.alias("number"), long.alias("long"), day.alias("day"),
        F.when(number, F.length(F.ltrim(whole_part, F.lit("-")))).alias("before"),
        F.when(number, F.length(fraction)).alias("after"))

    def all_are(condition: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(value.isNotNull(), F.coalesce(condition, F.lit(False)))), F.lit(True))

    found = facts.groupBy("kind", "column").agg(
        F.count("value").alias("values"), all_are(F.col("long").between(-2**31, 2**31 - 1)).alias("int"),
        all_are(F.col("long").isNotNull()).alias("bigint"), all_are(F.col("number")).alias("number"),
        all_are(F.col("day")).alias("day"), F.max("before").alias("before"), F.max("after").alias("after"))
    digits = F.col("before") + F.col("after")
    kind = (F.when(F.col("values") == 0, "void").when(F.col("int"), "int").when(F.col("bigint"), "bigint")
            .when(F.col("number") & (digits <= 38), F.concat(F.lit("decimal("), digits, F.lit(","), F.col("after"), F.lit(")")))
            .when(F.col("day"), "date").otherwise("string"))
    return found.select("kind", "column", kind.alias("type"), "values")
