"""Book-search API responses: outcome of each response, typed documents and
flat book records.

Bodies are parsed once with ``from_json`` against a declared schema, so the
whole path stays in the JVM: no Python, no schema inference, and the seven
needed fields are the only ones materialised (extra fields are ignored by
the parser).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import spread

DOC_FIELDS = ("key string, title string, author_name array<string>, "
              "first_publish_year int, isbn array<string>, publisher array<string>, "
              "language array<string>, edition_count int")
BODY_SCHEMA = f"docs array<struct<{DOC_FIELDS}>>, _corrupt_record string"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


#: Every value as text, for bodies with a field of an unexpected type.
_TEXT_SCHEMA = "docs array<struct<" + ", ".join(f"{f.split()[0]} string" for f in DOC_FIELDS.split(", ")) + ">>"


def parse_body(body: Column) -> Column:
    """The body parsed once against :data:`BODY_SCHEMA`."""
    return F.from_json(body, BODY_SCHEMA, _PARSE_OPTIONS)


def is_json_object(body: Column) -> Column:
    """True when the body is one complete JSON object, whatever the types of
    its fields. Put into a list before a known last element, it must be the
    only other element; what follows its closing brace would show."""
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(',{"_end":1}]')), "array<struct<_end:int>>",
                         {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(listed) == 2) & F.get(listed, F.lit(0)).isNotNull()
                      & (F.get(listed, F.lit(1))["_end"] == 1), F.lit(False))


def _typed_docs(body: Column) -> Column:
    """Documents with each field typed on its own; one that doesn't fit its
    type is null."""
    def typed(doc: Column) -> Column:
        fields = []
        for name, kind in (f.split() for f in DOC_FIELDS.split(", ")):
            value = doc[name]
            fields.append((F.from_json(value, kind) if kind.startswith("array") else value.try_cast(kind)).alias(name))
        return F.struct(*fields)
    return F.transform(F.from_json(body, _TEXT_SCHEMA)["docs"], typed)


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``outcome``, ``docs`` (the parsed array for ok
    responses, else null) and ``n_docs``.

    outcome: no_response (no status), http_error (status not 200), malformed
    (200 but not one complete JSON object), no_docs (docs absent, null or
    empty), else ok.
    """
    out = spread(responses).withColumn(
        "_parsed", F.when(F.col("status") == 200, parse_body(F.col("body"))))
    out = out.withColumn("_ok_json", (F.col("status") == 200) & is_json_object(F.col("body")))
    as_declared = F.col("_parsed").getField("_corrupt_record").isNull()
    out = out.withColumn("_docs", F.when(F.col("_ok_json") & as_declared, F.col("_parsed").getField("docs"))
                         .when(F.col("_ok_json"), _typed_docs(F.col("body"))))
    outcome = (F.when(F.col("status").isNull(), "no_response")
               .when(F.col("status") != 200, "http_error")
               .when(~F.col("_ok_json"), "malformed")
               .when(F.coalesce(F.size("_docs"), F.lit(-1)) <= 0, "no_docs")
               .otherwise("ok"))
    return (out.withColumn("outcome", outcome)
            .withColumn("docs", F.when(F.col("outcome") == "ok", F.col("_docs")))
            .withColumn("n_docs", F.when(F.col("outcome") == "ok", F.size("docs"))
                        .otherwise(0).cast("int"))
            .drop("_parsed", "_ok_json", "_docs"))


def response_validation(responses: DataFrame) -> DataFrame:
    """(response_id, term_id, status, outcome, docs) per response."""
    return parsed_responses(responses).select(
        "response_id", "term_id", "status", "outcome", F.col("n_docs").alias("docs"))


def docs(responses: DataFrame) -> DataFrame:
    """One row per document of each ok response, in order, pos from 1, with
    the response's id, term and request time.

    ``docs`` is null for every response that is not ok. The outer explode is
    deliberate: a plain explode lets the optimizer infer a ``size(docs) > 0``
    filter and push it below the parse, where it would expand ``from_json``
    several times per row. Dropping the outer explode's empty rows above the
    generator keeps the parse to one evaluation per response.
    """
    ok = parsed_responses(responses)
    exploded = ok.select("response_id", "term_id", "requested_at",
                         F.posexplode_outer("docs").alias("pos0", "doc"))
    return exploded.where(F.col("pos0").isNotNull()).select(
        "response_id", "term_id", "requested_at",
        (F.col("pos0") + 1).cast("int").alias("pos"), "doc")


def typed_docs(responses: DataFrame) -> DataFrame:
    """Typed document rows, list fields kept as arrays (null elements kept)."""
    d = F.col("doc")
    return docs(responses).select(
        "response_id", "pos",
        d.getField("key").alias("work_key"),
        d.getField("title").alias("title"),
        d.getField("author_name").alias("author_name"),
        d.getField("first_publish_year").alias("year"),
        d.getField("isbn").alias("isbn"),
        d.getField("publisher").alias("publisher"),
        d.getField("language").alias("language"),
        d.getField("edition_count").alias("edition_count"))


def _non_null(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def book_record_columns(doc: Column) -> list[Column]:
    """The seven flat book columns of a search document.

    title, or ''; authors joined by ', '; first publish year; the first ISBN
    (null for none); the first two publishers joined; languages joined;
    edition count, or 0. Null elements are skipped and absent lists give ''.
    """
    return [
        F.coalesce(doc.getField("title"), F.lit("")).alias("title"),
        F.concat_ws(", ", doc.getField("author_name")).alias("author"),
        doc.getField("first_publish_year").alias("year"),
        F.get(_non_null(doc.getField("isbn")), 0).alias("isbn"),
        F.concat_ws(", ", F.slice(_non_null(doc.getField("publisher")), 1, 2)).alias("publisher"),
        F.concat_ws(", ", doc.getField("language")).alias("language"),
        F.coalesce(doc.getField("edition_count"), F.lit(0)).alias("edition_count"),
    ]


BOOK_COLUMNS = ["title", "author", "year", "isbn", "publisher", "language", "edition_count"]


def book_records(responses: DataFrame) -> DataFrame:
    """One flat seven-column book record per document of each ok response,
    keyed by (response_id, pos), with the response's term_id."""
    return docs(responses).select("response_id", "pos", "term_id",
                                  *book_record_columns(F.col("doc")))


def keyed_docs(responses: DataFrame) -> DataFrame:
    """Documents that carry a work key, with the fields reports use."""
    d = F.col("doc")
    return (docs(responses).select(
        "response_id", "term_id", "requested_at", "pos",
        d.getField("key").alias("work_key"), d.getField("title").alias("title"),
        d.getField("author_name").alias("author_name"),
        d.getField("isbn").alias("isbn"), d.getField("publisher").alias("publisher"),
        d.getField("language").alias("language"),
        d.getField("edition_count").alias("edition_count"))
        .where(F.col("work_key").isNotNull()))
