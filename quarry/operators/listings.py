"""Cleaning raw catalog listings into typed rows.

The cleaner keeps every row.  Prices lose currency marks and white space and
must then be a plain decimal numeral; ratings are the exact words One..Five;
missing prices and ratings take the whole-table median; the stock flag is a
case-insensitive substring test; rupee prices use a fixed rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import (contains_ci, parse_decimal, round_half_even,
                                   strip_ws, word_to_int)

# Rating words of the card's star-rating class, mapped to stars.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

# Fixed pound-to-rupee conversion rate.
GBP_TO_INR = 105.50

# Characters removed from price text: the pound sign and the stray 'Â' left by
# UTF-8 text read as Latin-1.
PRICE_MARKS = "£Â"

IN_STOCK_PHRASE = "in stock"


def parsed_price(col):
    return parse_decimal(strip_ws(F.translate(col, PRICE_MARKS, "")))


def clean_listings(raw: DataFrame, *, price_col: str = "price", rating_col: str = "star_rating",
                   availability_col: str = "availability", keep: list[str] | None = None,
                   rate: float = GBP_TO_INR) -> DataFrame:
    """Typed listings: ``keep`` columns, then price_gbp, price_inr, rating, in_stock.

    The two medians are scalar subqueries: Spark computes them once with a
    partial (map-side) aggregate and broadcasts the single value.  The aggregate
    keeps one count per distinct price or rating; prices are in pence, so there are
    few of them however many listings there are.
    """
    keep = keep if keep is not None else ["seq", "title", "category"]
    parsed = raw.select(
        *keep,
        parsed_price(F.col(price_col)).alias("_price"),
        word_to_int(F.col(rating_col), RATING_WORDS).alias("_rating"),
        contains_ci(F.col(availability_col), IN_STOCK_PHRASE).alias("in_stock"),
    )
    medians = raw.select(
        parsed_price(F.col(price_col)).alias("p"),
        word_to_int(F.col(rating_col), RATING_WORDS).alias("r"))
    median_price = medians.agg(F.median("p")).scalar()
    median_rating = medians.agg(F.median("r")).scalar()
    price_gbp = F.coalesce(F.col("_price"), median_price)
    rating = F.rint(F.coalesce(F.col("_rating").cast("double"), median_rating)).cast("int")
    return parsed.select(
        *keep,
        price_gbp.alias("price_gbp"),
        round_half_even(price_gbp * F.lit(rate), 2).alias("price_inr"),
        rating.alias("rating"),
        "in_stock",
    )


def null_counts_long(df: DataFrame, stage: str | None = None, total_label: str = "*",
                     nan_is_null: bool = False) -> DataFrame:
    """One row per column with its NULL count, plus a total row, in one pass.

    With ``nan_is_null`` a floating NaN also counts as missing.
    """
    types = dict(df.dtypes)

    def missing(c: str):
        cond = F.col(c).isNull()
        if nan_is_null and types[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond)

    wide = df.agg(*[missing(c).alias(f"c{i}") for i, c in enumerate(df.columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n"))
             for i, c in enumerate(df.columns)]
    total = sum((F.col(f"c{i}") for i in range(len(df.columns))), F.lit(0))
    pairs.append(F.struct(F.lit(total_label).alias("column_name"), total.alias("n")))
    long = wide.select(F.inline(F.array(*pairs)))
    if stage is not None:
        long = long.select(F.lit(stage).alias("stage"), "column_name", "n")
    return long
