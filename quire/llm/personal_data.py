"""Personal data in texts: fixed patterns, and contexts learned from them.

E-mail and IP addresses, payment cards and phone numbers follow patterns. They
also serve as seeds: the two words before the one where an identifier starts
are its *context*. Other words with many digits or an @ are candidates.
Contexts and identifiers form a graph; a context is trusted as far as what
follows it is known, and an identifier as far as its contexts are. After a few
rounds of that, contexts with many known identifiers and hardly any others
mark what no pattern knows, such as membership numbers.

Everything is made of Spark SQL functions. Positions are code points, ends
exclusive. Spark finds matches but not their places, so places come from the
lengths of the pieces between the matches. Patterns use possessive repeats and
start only where a run of characters starts, which keeps them linear on very
long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import unwrapped, wrapped
from quire.session import prepare, stored

#: Pattern, what a text with a match must contain, and what a match must meet.
KINDS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              "[@]", "true"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
           r"m rlike '^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:[.]|$)){4}$'"),
    "card": (r"[0-9](?:[ -]?[0-9])++", "[0-9][ 0-9-][0-9]",
             "length(regexp_replace(m, '[ -]', '')) between 16 and 19 and luhn_check(regexp_replace(m, '[ -]', ''))"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
              "length(regexp_replace(m, '[^0-9]', '')) between 8 and 15"),
}
#: A word with a digit or @, and what is searched for a context: the characters
#: before a match, of which the last may belong to the same word.
_TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_CONTEXT_CHARS = 60
_CONTEXT = r"(\S+\s+\S+)\s+\S*$"

#: An identifier that no pattern knows has this many digits at least.
IDENTIFIER_DIGITS = 6
ROUNDS = 3
#: Known identifiers that a context needs, and their share of all that follow it.
CONTEXT_SUPPORT, CONTEXT_TRUST = 5, 0.9

_SPANS = "array<struct<start:int,end:int>>"


def _matches(pattern: str, test: str) -> Column:
    """Places of the matches of ``pattern`` in ``text`` that pass ``test``, a
    condition on the match ``m``."""
    quoted = pattern.replace("\\", "\\\\")
    return F.expr(f"""aggregate(
      zip_with(regexp_extract_all(text, '{quoted}', 0), split(text, '{quoted}', -1), (m, gap) -> named_struct(
        'before', length(gap), 'long', coalesce(length(m), 0), 'good', m is not null and ({test}))),
      named_struct('at', 0, 'found', cast(array() as {_SPANS})),
      (a, x) -> named_struct('at', a.at + x.before + x.long, 'found', if(x.good, concat(a.found, array(named_struct(
        'start', a.at + x.before, 'end', a.at + x.before + x.long))), a.found)),
      a -> a.found)""")


def _scan(documents: DataFrame) -> DataFrame:
    """``documents`` with a row number, its spans by kind, and those of its words
    with many digits or an @ (``_tokens``), stored."""
    none = F.expr(f"cast(array() as {_SPANS})")
    token = _matches(_TOKEN, f"m like '%@%' or length(regexp_replace(m, '[^0-9]', '')) >= {IDENTIFIER_DIGITS}")
    return stored(documents.withColumn("text", F.coalesce("text", F.lit(""))).select(
        "*", F.monotonically_increasing_id().alias("_row"),
        *[F.when(F.col("text").rlike(hint), _matches(pattern, test)).otherwise(none).alias(f"_{name}")
          for name, (pattern, hint, test) in KINDS.items()],
        F.when(F.col("text").rlike("[0-9@]"), token).otherwise(none).alias("_tokens")), "personal-data")


def _in_context(found: DataFrame) -> DataFrame:
    """Each seed (``known`` 1) and candidate (0) with its row, place, ``value``
    and ``context``; those without a context are left out."""
    quoted = _CONTEXT.replace("\\", "\\\\")
    # Substrings are counted from the start of a string, so they are taken from
    # overlapping pieces of the text: c[k] has 2,000 characters from 1,000 k on.
    piece = "substring(c[cast({0} div 1000 as int)], {0} % 1000 + 1, {1})"
    before = piece.format(f"greatest(s.start - {_CONTEXT_CHARS}, 0)", f"least(s.start, {_CONTEXT_CHARS})")
    one = f"""named_struct('start', s.start, 'end', s.end, 'known', {{}}, 'value', if(s.end - s.start <= 1000,
      {piece.format("s.start", "s.end - s.start")}, substring(text, s.start + 1, s.end - s.start)),
      'context', lower(regexp_extract({before}, '{quoted}', 1)))"""
    return (found.select("_row", "text", "_tokens", F.concat(*[F.col(f"_{k}") for k in KINDS]).alias("_seeds"))
            .where("size(_seeds) + size(_tokens) > 0")
            .select("_row", F.explode(F.expr(f"""flatten(transform(
              array(transform(sequence(0, length(text) div 1000), k -> substring(text, 1000 * k + 1, 2000))),
              c -> concat(transform(_seeds, s -> {one.format(1)}), transform(
                filter(_tokens, t -> not exists(_seeds, s -> s.start < t.end and s.end > t.start)), s -> {one.format(0)}))))""")).alias("t"))
            .select("_row", "t.*").where("context != ''"))


def _trusted_contexts(tokens: DataFrame) -> DataFrame:
    """Contexts (``context``) whose followers are nearly all known."""
    graph = stored(tokens.groupBy("context", "value").agg(F.max("known").alias("known")), "contexts")
    seeds = graph.groupBy("value").agg(F.max("known").cast("double").alias("seed"))
    scores = seeds.select("value", "seed", F.col("seed").alias("score"))
    for _ in range(ROUNDS):
        contexts = (graph.join(scores, "value").groupBy("context")
                    .agg(F.sum("score").alias("sure"), F.count(F.lit(1)).alias("of"))
                    .withColumn("trust", F.col("sure") / (F.col("of") + 1)))
        contexts = stored(contexts, "context-trust")
        scores = (graph.join(contexts, "context").groupBy("value").agg(F.max("trust").alias("trust"))
                  .join(seeds, "value").select("value", "seed", F.greatest("seed", "trust").alias("score")))
    known = graph.groupBy("context").agg(F.sum("known").alias("support")).where(F.col("support") >= CONTEXT_SUPPORT)
    return contexts.where(F.col("trust") >= CONTEXT_TRUST).join(known, "context").select("context")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` (with ``text``) plus one column of spans for each kind,
    ``_email``, ``_ip``, ``_card`` and ``_phone``, and ``_other`` for what a
    trusted context reveals: arrays of (start, end), ordered, each kind free of
    overlaps. Every row stays, repeated ones too; a null text becomes an empty
    one without spans."""
    prepare(documents.sparkSession)
    found = _scan(documents)
    tokens = _in_context(found)
    new = (tokens.where("known = 0").join(_trusted_contexts(tokens), "context")
           .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_other")))
    return (found.join(stored(new, "revealed"), "_row", "left")
            .withColumn("_other", F.coalesce("_other", F.expr(f"cast(array() as {_SPANS})")))
            .drop("_row", "_tokens"))


def span_list(kinds: list[str]) -> Column:
    """The spans of ``kinds`` as ``kind:start:end``, joined by commas."""
    return F.array_join(F.concat(*[
        F.expr(f"transform(_{k}, s -> concat_ws(':', '{k}', s.start, s.end))") for k in kinds]), ",")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with all personal data in ``text`` replaced by the name of
    its kind, as in ``[email]``. Where spans overlap, the first to start names
    the whole. Other columns, the rows and null texts stay as they are, except
    that ``n_chars``, if there, follows the new text."""
    found = find_personal_data(wrapped(documents).withColumn("_null", F.col("text").isNull()))
    spans = F.sort_array(F.concat(*[
        F.expr(f"transform(_{k}, s -> named_struct('start', s.start, 'end', s.end, 'kind', '{k}'))")
        for k in [*KINDS, "other"]]))
    text = F.when(F.size("_spans") == 0, F.col("text")).otherwise(F.expr("""aggregate(_spans,
        named_struct('at', 0, 'parts', cast(array() as array<string>)),
        (a, s) -> if(s.start < a.at, named_struct('at', greatest(a.at, s.end), 'parts', a.parts),
          named_struct('at', s.end, 'parts', concat(a.parts, array(
            substring(text, a.at + 1, s.start - a.at), concat('[', s.kind, ']'))))),
        a -> concat(array_join(a.parts, ''), substring(text, a.at + 1)))"""))
    masked = found.withColumn("_spans", spans).withColumn("text", F.when(~F.col("_null"), text))
    return unwrapped(masked, documents.columns, n_chars=F.length("text").cast("bigint"))


def personal_data_report(spark, data_dir: str) -> DataFrame:
    """Places of personal data in every document: counts, a digest of the
    pattern matches, and all spans."""
    from quire.sources.tables import read_table
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[F.size(f"_{k}").cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(span_list(list(KINDS)).cast("binary"), 256).alias("base_sha256"),
        span_list([*KINDS, "other"]).alias("spans"))
