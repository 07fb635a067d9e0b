"""The shop's own books ranked for the configured searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import nfc
from quire.operators.master import catalogue_prices, searched_titles
from quire.session import stored

#: How fast repeated words stop counting, and how much long texts lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """Runs of letters and decimal digits in the lower-cased NFC text."""
    return F.regexp_extract_all(F.lower(nfc(text)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def rank_books(terms: DataFrame, pages: DataFrame, responses: DataFrame, most: int = 10) -> DataFrame:
    """For each enabled search term its ``most`` best books by BM25 score, over
    title keys of the catalogue and the authors that search results name.

    Only words that some query has leave the books' texts, as one row for each
    word and book. A word in very many books is no hot key: scores are added up
    by term and book, and each task keeps its own best before they are ranked.
    """
    authors = searched_titles(responses).select("key", F.concat_ws(" ", "authors").alias("authors"))
    text = F.concat_ws(" ", "key", "authors")
    books = stored(catalogue_prices(pages).select("key").join(authors, "key", "left")
                   .select("key", words_of(text).alias("words")).withColumn("length", F.size("words")), "book-words")
    n_books, mean = books.agg(F.count(F.lit(1)), F.avg("length")).first()
    query = terms.where("enabled").select("term_id", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
    asked = stored(query.distinct(), "query-words")
    found = (books.select("key", "length", F.explode("words").alias("word"))
             .join(asked.select("word").distinct(), "word", "left_semi")
             .groupBy("word", "key", "length").agg(F.count(F.lit(1)).alias("times")))
    found = stored(found, "query-words-in-books")
    having = found.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    rarity = F.log(1 + (F.lit(n_books) - F.col("having") + 0.5) / (F.col("having") + 0.5))
    damped = F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0))
    scores = (found.join(asked.join(having, "word").select("term_id", "word", rarity.alias("rarity")), "word")
              .groupBy("term_id", F.col("key").alias("title"))
              .agg(F.sum(F.col("rarity") * (SATURATION + 1) * F.col("times") / damped).alias("score")))
    best = Window.partitionBy("term_id").orderBy(F.round("score", 6).desc(), "title")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("term_id", "rank", "title", "score"))
