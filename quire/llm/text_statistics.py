"""Statistics of whole texts as Spark SQL expressions, for quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRAM_WORDS = 5

#: Starts of the words in five-word windows found twice or more. Windows are
#: compared by 64-bit hashes; only a text with a repeat pays for the sort.
_REPEAT_WORDS = """
if(size(_grams) = size(array_distinct(_grams)), 0L, aggregate(
  sort_array(transform(
    array(sort_array(transform(_grams, (g, i) -> named_struct('g', g, 'i', i)))),
    s -> transform(filter(
      transform(s, (x, j) -> named_struct('i', x.i, 'twice',
        coalesce(get(s, j - 1).g = x.g, false) or coalesce(get(s, j + 1).g = x.g, false))),
      x -> x.twice), x -> x.i))[0]),
  named_struct('n', 0L, 'end', 0),
  (a, i) -> named_struct('n', a.n + i + 5 - greatest(i, a.end), 'end', i + 5),
  a -> a.n))
"""

#: What learned rules may test; a share of nothing is 0.
RULE_STATISTICS = {
    "word_count": "cast(n_words as double)",
    "mean_word_chars": "coalesce(try_divide(word_chars, n_words), 0d)",
    "symbol_share": "coalesce(try_divide(n_symbols, word_chars), 0d)",
    "upper_share": "coalesce(try_divide(n_upper, word_chars), 0d)",
    "letter_share": "coalesce(try_divide(n_letters, word_chars), 0d)",
    "digit_share": "coalesce(try_divide(n_digits, word_chars), 0d)",
    "duplicate_line_share": "coalesce(try_divide(n_dup_lines, n_lines), 0d)",
    "repeat_word_share": "coalesce(try_divide(n_repeat_words, n_words), 0d)",
    "distinct_word_share": "coalesce(try_divide(n_distinct_words, n_words), 0d)",
    "words_per_line": "coalesce(try_divide(n_words, n_lines), 0d)",
}


_SPACE = " \t\n\x0b\x0c\r"


def _without(column: str, pattern: str) -> Column:
    """How many code points ``pattern`` takes away from ``column``."""
    return (F.length(column) - F.length(F.regexp_replace(column, pattern, ""))).cast("bigint")


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` (with ``text``) plus counts of the whole text, all bigint.

    Words are runs of anything but ASCII white space. ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_upper``, ``n_letters``, ``n_digits``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_distinct_words``, and ``n_repeat_words`` (words in five-word windows
    found twice or more in the text, the first included). A null text counts
    as an empty one: every count is 0.
    """
    keep = [c for c in documents.columns if c != "text"]
    text = documents.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    # Words only live as hashes. Lower-case letters, most of a text, are taken
    # out once, so the other kinds of characters are counted on what is left.
    hashed = text.select(
        *keep, F.length("_text").alias("_chars"),
        F.regexp_replace("_text", "[a-z\\p{L}&&[^\\p{Lu}]]+", "").alias("_rest"),
        F.transform(F.split(F.btrim("_text", F.lit(_SPACE)), f"[{_SPACE}]+", -1),
                    lambda w: F.when(w != "", F.xxhash64(w))).alias("_words"),
        F.expr("filter(split(_text, '\\n', -1), l -> l rlike '[^ \\\\x09-\\\\x0D]')").alias("_lines"))
    counted = hashed.select(
        *keep, "_chars", "_rest", "_words",
        F.when(F.get("_words", F.lit(0)).isNull(), 0).otherwise(F.size("_words")).alias("_n"),
        F.size("_lines").alias("_all_lines"), F.size(F.array_distinct("_lines")).alias("_new_lines"))
    grams = counted.select(
        *keep, "_n", "_chars", "_rest", "_all_lines", "_new_lines",
        F.when(F.col("_n") > 0, F.size(F.array_distinct("_words"))).otherwise(0).alias("_new_words"),
        F.expr("""if(_n >= 5, transform(
            array(zip_with(slice(_words, 1, greatest(_n, 5) - 1), slice(_words, 2, greatest(_n, 5) - 1), (x, y) -> xxhash64(x, y))),
            two -> zip_with(zip_with(slice(two, 1, greatest(_n, 5) - 4), slice(two, 3, greatest(_n, 5) - 4), (x, y) -> xxhash64(x, y)),
                            slice(_words, 5, greatest(_n, 5) - 4), (x, y) -> xxhash64(x, y)))[0],
            cast(array() as array<bigint>))""").alias("_grams"))
    rest = _without("_rest", "\\p{Lu}+")
    return grams.select(
        *keep, F.col("_n").cast("bigint").alias("n_words"),
        (F.col("_chars") - _without("_rest", f"[{_SPACE}]+")).cast("bigint").alias("word_chars"),
        _without("_rest", "[#*$%&|<>]+").alias("n_symbols"),
        rest.alias("n_upper"),
        (F.col("_chars") - F.length("_rest") + rest).cast("bigint").alias("n_letters"),
        _without("_rest", "[0-9]+").alias("n_digits"),
        F.col("_all_lines").cast("bigint").alias("n_lines"),
        (F.col("_all_lines") - F.col("_new_lines")).cast("bigint").alias("n_dup_lines"),
        F.col("_new_words").cast("bigint").alias("n_distinct_words"),
        F.expr(_REPEAT_WORDS).cast("bigint").alias("n_repeat_words"))
