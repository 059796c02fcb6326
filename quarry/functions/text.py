"""Column expressions for cleaning scraped text.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+\z"

# A plain decimal numeral: optional sign, digits, optional fraction.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_ws(col: Column | str) -> Column:
    """Remove all surrounding white space (tabs and newlines included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def parse_decimal(col: Column) -> Column:
    """Value of a plain decimal numeral, NULL for anything else.

    ``try_cast`` alone would also accept forms such as ``1.5d`` or ``NaN``;
    the regular expression guard keeps only plain numerals.
    """
    return F.when(col.rlike(DECIMAL_NUMERAL), col.try_cast("double"))


def word_to_int(col: Column, words: dict[str, int]) -> Column:
    """Exact (case-sensitive) lookup of a word in a small fixed mapping."""
    mapping = F.create_map(*[x for k, v in words.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, col)


def contains_ci(col: Column, phrase: str) -> Column:
    """Lower-cased ``col`` contains ``phrase``; a missing value is false."""
    return F.coalesce(F.lower(col).contains(phrase.lower()), F.lit(False))


def round_half_even(col: Column, places: int = 0) -> Column:
    """Round to ``places`` decimals, ties to even, on the value times 10^places.

    ``rint`` works on the binary double the way NumPy does, so results agree
    with ``numpy.round`` where Spark's ``round``/``bround`` (decimal based)
    sometimes do not.
    """
    if places == 0:
        return F.rint(col)
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
