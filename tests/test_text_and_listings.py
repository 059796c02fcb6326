import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quarry.functions.text import parse_decimal, round_half_even, strip_ws
from quarry.operators.listings import clean_listings, null_counts_long


def test_strip_ws_removes_unicode_space_tabs_and_newlines(spark):
    rows = [("  a b \n",), ("\t x ",), ("\n\n",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(strip_ws("s")).collect()]
    assert got == [s.strip() if s is not None else None for (s,) in rows]


def test_parse_decimal_accepts_only_plain_numerals(spark):
    texts = ["12.50", "-3", "+4.25", "12.50d", "1,012.40", "n/a", "", "NaN", "1e3", "7.", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got == [12.5, -3.0, 4.25, None, None, None, None, None, None, None, None]


def test_round_half_even_matches_numpy_on_currency_products(spark):
    prices = [round(10 + i / 100, 2) for i in range(0, 5000)]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    got = [r[0] for r in df.select(round_half_even(F.col("p") * F.lit(105.5), 2)).collect()]
    want = [float(np.round(p * 105.5, 2)) for p in prices]
    assert got == want


def _brute_clean(rows):
    """Reference cleaning in plain pandas/Python for the test rows."""
    words = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}
    import re
    prices, ratings = [], []
    for r in rows:
        p = r["price"]
        v = None
        if p is not None:
            s = p.replace("£", "").replace("Â", "").strip()
            if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
                v = float(s)
        prices.append(v)
        ratings.append(words.get(r["star_rating"]))
    mp = float(pd.Series([p for p in prices if p is not None]).median())
    mr = float(pd.Series([x for x in ratings if x is not None]).median())
    out = []
    for r, p, x in zip(rows, prices, ratings):
        pg = p if p is not None else mp
        avail = r["availability"]
        out.append((r["seq"], r["title"], r["category"], pg, float(np.round(pg * 105.5 * 100) / 100),
                    int(np.round(x if x is not None else mr)), bool(avail is not None and "in stock" in avail.lower())))
    return out


def test_clean_listings_matches_brute_force_on_dirty_rows(spark):
    rows = [
        {"seq": 1, "title": " A ", "price": "£10.00", "star_rating": "Two", "availability": "In stock (3 available)", "category": "X"},
        {"seq": 2, "title": "B", "price": "Â£12.00", "star_rating": "two", "availability": "Not in stock", "category": "X"},
        {"seq": 3, "title": "C", "price": " £13.00\n", "star_rating": "Three ", "availability": None, "category": "x"},
        {"seq": 4, "title": "D", "price": "£1,012.40", "star_rating": None, "availability": "\n  In Stock  \n", "category": "Y"},
        {"seq": 5, "title": "E", "price": "n/a", "star_rating": "Zero", "availability": "Pre-order", "category": "Y"},
        {"seq": 6, "title": "F", "price": None, "star_rating": "Three", "availability": "Out of stock", "category": "Y"},
        {"seq": 7, "title": "F", "price": "12.50d", "star_rating": "Three", "availability": "In stock", "category": "Y"},
        {"seq": 8, "title": "G", "price": "", "star_rating": "Two", "availability": "in stock", "category": "Y"},
    ]
    schema = "seq bigint, title string, price string, star_rating string, availability string, category string"
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    got = sorted(tuple(r) for r in clean_listings(df).collect())
    assert got == sorted(_brute_clean(rows))


def test_clean_listings_rounds_imputed_rating_half_to_even(spark):
    schema = "seq bigint, title string, price string, star_rating string, availability string, category string"
    df = spark.createDataFrame([(1, "a", "1", "Two", None, "c"), (2, "b", "2", "Three", None, "c"),
                                (3, "c", "3", None, None, "c")], schema)
    ratings = {r.seq: r.rating for r in clean_listings(df).collect()}
    assert ratings[3] == 2  # median 2.5 rounds to the even 2


def test_null_counts_long_totals(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (None, None)], "a int, b string")
    got = {r.column_name: r.n for r in null_counts_long(df).collect()}
    assert got == {"a": 2, "b": 2, "*": 4}
    assert math.isclose(sum(v for k, v in got.items() if k != "*"), got["*"])


def test_corpus_folder_reader_and_scan(spark, tmp_path):
    from quarry.operators.corpus import read_corpus_folder, scan_corpus
    d = tmp_path / "docs" / "sub"
    d.mkdir(parents=True)
    (d / "doc_1.txt").write_text("\n  Returns are free.  \n")
    (d / "doc_2.txt").write_text("   ")
    (d / "doc_3.txt.bak").write_text("old")
    (d / "notes.md").write_text("# notes")
    got = [tuple(r) for r in scan_corpus(read_corpus_folder(spark, str(tmp_path / "docs"))).collect()]
    assert got == [("doc_1", "Returns are free.", "doc_1.txt")]
