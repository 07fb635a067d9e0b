"""Column expressions shared by the jobs: name keys, price and date values,
line totals, URL parts and form encoding.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen; only :func:`nfc` needs Python (Spark has no Unicode normalisation).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# A price value: optional minus, digits, optionally a point and digits.
_PRICE_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"
# A card price: digits, optionally a point and digits (no sign, no grouping).
_CARD_PRICE_SHAPE = r"^[0-9]+(\.[0-9]+)?$"
# A date value: yyyy-mm-dd followed by nothing, a space or 'T' (then anything).
_DATE_SHAPE = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends (a character-set trim, no regex)."""
    return F.trim(_c(col), F.lit(WHITE_SPACE))


def squash_ws(col: Column | str) -> Column:
    """Collapse each run of Unicode white space to one space and trim the ends.

    Every white-space character is first mapped to a plain space with
    ``translate`` (a character map), so the only regular expression left is
    the cheap one that collapses runs of spaces.
    """
    spaced = F.translate(_c(col), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.trim(F.regexp_replace(spaced, "  +", " "))


def name_key(col: Column | str) -> Column:
    """Lower-cased name with white space runs made one space, ends trimmed.

    Empty results become null, so they never group or match.
    """
    key = squash_ws(F.lower(_c(col)))
    return F.when(key != "", key)


product_key = name_key
"""Key of a product name: case and white space do not matter."""


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Arrow-batched)."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def title_key(col: Column | str) -> Column:
    """Key for matching book titles across sources: NFC, then :func:`name_key`."""
    return name_key(nfc(_c(col)))


def _shaped(col: Column | str, shape: str, value: Callable[[Column], Column]) -> Column:
    """``value`` of a text that has this shape without outer white space, else
    null. Most texts have none, and only the others are stripped."""
    text, stripped = _c(col), strip_ws(col)
    return F.when(text.rlike(shape), value(text)).when(stripped.rlike(shape), value(stripped))


def price_value(col: Column | str) -> Column:
    """Price text read as a double when it has the shape -?digits[.digits]."""
    return _shaped(col, _PRICE_SHAPE, lambda text: text.cast("double"))


def date_value(col: Column | str) -> Column:
    """Sale date text read as a date when its first ten characters form a real
    calendar date yyyy-mm-dd followed by nothing, a space or 'T'."""
    return _shaped(col, _DATE_SHAPE, lambda text: F.substring(text, 1, 10).try_cast("date"))


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """Price times quantity as an unrounded double; null if either is null."""
    return (price_value(price) * _c(quantity).cast("double")).alias("total")


def card_price(col: Column | str) -> Column:
    """Price of a scraped card: drop every '£' and 'Â', strip Unicode white
    space at both ends, then read digits[.digits] as a double."""
    text = strip_ws(F.translate(_c(col), "£Â", ""))
    return F.when(text.rlike(_CARD_PRICE_SHAPE), text.cast("double"))


def last_segment(col: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.element_at(F.split(_c(col), "/"), -1)


def path_segment(col: Column | str, n: int) -> Column:
    """The n-th (1-based) '/'-separated segment of a path, null if absent."""
    return F.get(F.split(_c(col), "/"), n - 1)


def url_site(col: Column | str) -> Column:
    """The url up to, not including, its third '/' (scheme and host)."""
    return F.substring_index(_c(col), "/", 3)


def form_encode(col: Column | str) -> Column:
    """application/x-www-form-urlencoded value: UTF-8 bytes; letters, digits
    and '-', '.', '_', '~' kept; space as '+'; other bytes as %XX (upper hex).

    Spark's url_encode keeps '*' and encodes '~', so those two are adjusted.
    """
    enc = F.url_encode(_c(col))
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def sorted_reasons(*rules: tuple[str, Column]) -> Column:
    """Array of the names of the rules whose condition holds, each once, in
    alphabetical order (empty when none holds)."""
    names = [F.when(cond, F.lit(name)) for name, cond in sorted(rules)]
    return F.filter(F.array(*names), lambda x: x.isNotNull())
