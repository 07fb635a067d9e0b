"""Column functions on small made-up rows, including the awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from quire.functions import text


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_price_value_shapes(spark):
    got = _one(spark, text.price_value,
               ["89", "71.20", " 25 ", "x", "n/a", "€15", "12.5d", "1,234.50", "-30", None, "",
                "2000000000", " 15\t"])
    assert got == [89.0, 71.2, 25.0, None, None, None, None, None, -30.0, None, None,
                   2e9, 15.0]


def test_line_total_does_not_overflow(spark):
    df = spark.createDataFrame([("2000000000", 2), ("1.5", 2), (None, 3), ("7", None)],
                               "price string, quantity bigint")
    got = [r[0] for r in df.select(text.line_total("price", "quantity")).collect()]
    assert got == [4_000_000_000.0, 3.0, None, None]


def test_date_value_rules(spark):
    got = _one(spark, text.date_value,
               ["2024-03-05", " 2024-03-05 ", "2024-03-05 10:11:12", "2024-03-05T10:11",
                "2024/03/05", "05/03/2024", "junk", "0000-00-00", "2025-02-30", None, "",
                "2024-03-05x", "2024-2-05"])
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, d, None, None, None, None, None, None, None, None, None]


def test_values_with_any_line_end_or_space_around_them(spark):
    around = ["\n", "\r\n", "\u0085", "\u2028", "\u3000"]
    assert _one(spark, text.price_value, [f"7.5{s}" for s in around] + [f"{s}7.5" for s in around]) == [7.5] * 10
    day = dt.date(2024, 2, 29)
    assert _one(spark, text.date_value, [f"2024-02-29{s}" for s in around] + [f"{s}2024-02-29" for s in around]) == [day] * 10
    assert _one(spark, text.price_value, ["7\n5", "7.\n"]) == [None, None]


def test_plain_values_are_not_stripped_first(spark):
    """Stripping takes longer than all else, and hardly any value needs it."""
    df = spark.createDataFrame([("2024-02-29",)], "v string")
    for value in (text.price_value, text.date_value):
        plan = df.select(value("v").alias("x"))._jdf.queryExecution().analyzed().toString()
        first = plan[plan.index("CASE WHEN"):].split(" THEN ")[0]
        assert "RLIKE" in first and "trim(" not in first


def test_name_key_folds_case_and_unicode_space(spark):
    got = _one(spark, text.name_key,
               ["Wireless  Headset", "\twireless headset ", "WIRELESS HEADSET", "", "   ",
                None, "夜の MOUSE"])
    assert got == ["wireless headset"] * 3 + [None, None, None, "夜の mouse"]


def test_title_key_normalises_to_nfc(spark):
    composed, decomposed = "Caf\u00e9  Noir", "Cafe\u0301 noir"
    got = _one(spark, text.title_key, [composed, decomposed])
    assert got[0] == got[1] == "caf\u00e9 noir"


def test_card_price_cleaning(spark):
    got = _one(spark, text.card_price,
               ["£9.50", "Â£9.50", " £9.50 ", "£1,200.50", "£12d", None, "£-3"])
    assert got == [9.5, 9.5, 9.5, None, None, None, None]


def test_form_encode_matches_form_rules(spark):
    got = _one(spark, text.form_encode,
               ["python programming", "  Machine Learning ", "c++ templates", "a~b*c-d.e_f",
                "poésie", "", "statistics & probability"])
    assert got == ["python+programming", "++Machine+Learning+", "c%2B%2B+templates",
                   "a~b%2Ac-d.e_f", "po%C3%A9sie", "", "statistics+%26+probability"]


def test_url_site_and_segments(spark):
    df = spark.createDataFrame([("https://books-st000.shelf.example/index.html",
                                 "landing/st001/2024-01-01/books.csv")], "u string, p string")
    r = df.select(text.url_site("u"), text.last_segment("p"), text.path_segment("p", 2)).first()
    assert tuple(r) == ("https://books-st000.shelf.example", "books.csv", "st001")


def test_sorted_reasons(spark):
    df = spark.createDataFrame([(1, None), (None, 2), (None, None), (1, 2)], "a int, b int")
    got = [r[0] for r in df.select(text.sorted_reasons(
        ("z_b_missing", F.col("b").isNull()), ("a_missing", F.col("a").isNull()))).collect()]
    assert got == [["z_b_missing"], ["a_missing"], ["a_missing", "z_b_missing"], []]
