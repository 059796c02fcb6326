"""Quality rules whose thresholds follow each language and source.

A document first has to pass fixed base rules: enough words, and not mostly
repeated passages.  Of those that pass, mergeable quantile sketches per language
and source give the usual value and spread of three measures; a document far above
what is usual where it comes from is rejected.  Everything is built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shared import stored, without
from quarry.llm.words import word_list

SYMBOLS = r"[#*$%&|<>]"

#: For each measure, how far above the median is still usual, besides SPREADS
#: times the distance from the 5% quantile to the median.  The lower half of the
#: values sets the spread, so that junk in the upper half can't widen it.
MEASURES = {
    "symbol_share": ("n_symbols / n_words", 0.15),
    "duplicate_line_share": ("n_dup_lines / n_lines", 0.4),
    "word_length": ("word_chars / n_words", 4.0),
}
SPREADS = 3.0
#: A sketch counts values by their order of magnitude to this base, so a quantile is off
#: by half a percent at most.  Counts add up exactly, whatever the order of the rows.
SKETCH_BASE = 1.01
#: Documents from which a group's thresholds are all its own.  With fewer, its language's
#: thresholds, or those of all documents, make up for the share that is missing.
LEAST_DOCUMENTS = 50
#: Measures that can't be compared between languages.  Instead of other languages'
#: thresholds, more slack makes up for few documents.
OF_LANGUAGE = {"word_length"}
#: Groups up to which the table of thresholds is sent to all executors.
MOST_BROADCAST_GROUPS = 100_000

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed")


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows found twice or more in the text.

    Each window becomes a number: its hash above, its position below.  Sorted, equal
    windows are neighbours; the words themselves confirm a match.
    """
    def count(ws: Column) -> Column:
        n = F.size(ws)
        bits = F.length(F.bin(n.cast("long")))
        return F.when(n < 4, F.lit(0)).otherwise(_with(bits, lambda b: _with(
            F.sort_array(F.slice(F.transform(ws, lambda w, i: F.call_function("shiftleft", F.call_function(
                "shiftright", F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)), b), b).bitwiseOR(i.cast("long"))), 1, F.greatest(n - 2, F.lit(1)))),
            lambda keys: covered(ws, keys, b))))

    def covered(ws: Column, keys: Column, b: Column) -> Column:
        place = lambda key: (key - F.call_function("shiftleft", F.call_function("shiftright", key, b), b)).cast("int")
        same = lambda p, q: ((F.get(ws, p) == F.get(ws, q)) & (F.get(ws, p + 1) == F.get(ws, q + 1))
                             & (F.get(ws, p + 2) == F.get(ws, q + 2)))

        def twin(key: Column, other: Column) -> Column:
            return F.coalesce((F.call_function("shiftright", key, b) == F.call_function("shiftright", other, b))
                              & same(place(key), place(other)), F.lit(False))

        found = F.filter(F.transform(keys, lambda key, i: F.when(
            twin(key, F.get(keys, i + 1)) | twin(key, F.get(keys, i - 1)), place(key))), lambda p: p.isNotNull())
        return _with(F.sort_array(found), lambda ps: F.aggregate(F.transform(
            ps, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(ps, i + 1) - p, F.lit(3)))), F.lit(0), lambda a, x: a + x))

    return _with(words, count).cast("long")


def with_base_measures(docs: DataFrame, text_col: str = "text", least_words: int = 50,
                       most_repeated: int = 50) -> DataFrame:
    """Add counts of words, their code points, symbols, lines with a word, lines equal
    to an earlier one and words in repeated passages, and ``base_failed``: fewer than
    ``least_words`` words, or over ``most_repeated`` percent of them repeated.
    Null counts as an empty text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    found = _with(word_list(F.col(text_col)), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        repeated_words(ws).alias("n_repeat_words")))
    kept = without(docs, *BASE_COLUMNS, "_words", "_lines", "_symbols")
    counted = kept.withColumns({
        "_words": found,
        "_lines": _with(lines, lambda ls: F.struct(F.size(ls).alias("all"), F.size(F.array_distinct(ls)).alias("unlike"))),
        "_symbols": F.regexp_count(text, F.lit(SYMBOLS))})
    n_words, repeated = F.col("_words.n_words"), F.col("_words.n_repeat_words")
    return counted.select(
        *[f"`{c}`" for c in kept.columns], n_words.alias("n_words"), F.col("_words.word_chars").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"), F.col("_lines.all").cast("long").alias("n_lines"),
        (F.col("_lines.all") - F.col("_lines.unlike")).cast("long").alias("n_dup_lines"), repeated.alias("n_repeat_words"),
        ((n_words < least_words) | (100 * repeated > most_repeated * n_words)).alias("base_failed"))


def sketches(passed: DataFrame) -> DataFrame:
    """Quantile sketches of every measure by language and source: ``n`` documents per
    ``magnitude``, which is null for zero.  A group has a few thousand rows at most."""
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.expr(value).cast("double").alias("value"))
                                 for name, (value, _) in MEASURES.items()]))
    magnitude = F.when(F.col("found.value") > 0, F.ceil(F.log("found.value") / math.log(SKETCH_BASE)).cast("int"))
    return passed.select("lang", "source", values.alias("found")).groupBy(
        "lang", "source", F.col("found.measure").alias("measure"), magnitude.alias("magnitude")).agg(F.count(F.lit(1)).alias("n"))


def thresholds(measured: DataFrame) -> DataFrame:
    """Per language and source the highest usual value of each measure.

    One sketch per group and measure; a language's sketch is the merger of those of
    its sources, and the overall sketch that of all languages.  The fewer documents a
    group has, the more its thresholds lean on those of the wider group.
    """
    groups = stored(sketches(measured.where(~F.col("base_failed"))), "quality-sketches")

    def limits(keys: list[str], suffix: str) -> DataFrame:
        group = Window.partitionBy(*keys, "measure")
        ranked = groups.groupBy(*keys, "measure", "magnitude").agg(F.sum("n").alias("n")).select(
            *keys, "measure", F.sum("n").over(group).alias("n"), F.sum("n").over(group.orderBy(F.asc_nulls_first("magnitude"))).alias("rank"),
            F.coalesce(2 * F.pow(F.lit(SKETCH_BASE), "magnitude") / (1 + SKETCH_BASE), F.lit(0.0)).alias("value"))
        at = lambda name, q: F.min(F.when((F.col("measure") == name) & (F.col("rank") >= F.col("n") * q), F.col("value")))
        return ranked.groupBy(*keys).agg(F.max("n").alias(f"n{suffix}"), *[
            (at(name, 0.5) + SPREADS * (at(name, 0.5) - at(name, 0.05)) + slack).alias(f"{name}{suffix}")
            for name, (_, slack) in MEASURES.items()]).withColumnsRenamed({k: f"{k}{suffix}" for k in keys})

    def leaning(name: str, suffix: str, parent: Column) -> Column:
        share = F.least(F.col(f"n{suffix}") / LEAST_DOCUMENTS, F.lit(1.0))
        return F.when(share < 1, share * F.col(f"{name}{suffix}") + (1 - share) * parent).otherwise(F.col(f"{name}{suffix}"))

    def most(name: str) -> Column:
        if name in OF_LANGUAGE:
            language = F.col(f"{name}_lang") + MEASURES[name][1] * (F.greatest(LEAST_DOCUMENTS / F.col("n_lang"), F.lit(1.0)) - 1)
        else:
            language = leaning(name, "_lang", F.col(f"{name}_all"))
        return leaning(name, "_own", language).alias(f"most_{name}")

    own, language, overall = limits(["lang", "source"], "_own"), limits(["lang"], "_lang"), limits([], "_all")
    return (own.join(language, F.col("lang_own").eqNullSafe(F.col("lang_lang"))).join(F.broadcast(overall))  # one row
            .select(F.col("lang_own").alias("lang"), F.col("source_own").alias("source"), *[most(name) for name in MEASURES]))


def apply_quality_rules(measured: DataFrame) -> DataFrame:
    """Add ``kept`` to rows that have the base measures, ``lang`` and ``source``.

    False where the base rules failed or a measure exceeds the threshold of the
    row's language and source; null is a language or source of its own.  Equal tables
    get equal verdicts, however their rows are spread.  ``measured`` is read twice, so
    hand over a stored table if it is costly.
    """
    limits = thresholds(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    limits = F.broadcast(limits) if limits.count() <= MOST_BROADCAST_GROUPS else limits
    joined = without(measured, "kept").join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for name, (value, _) in MEASURES.items():
        usual = usual & F.coalesce(F.expr(value) <= F.col(f"most_{name}"), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & usual).drop("_lang", "_source", *[f"most_{name}" for name in MEASURES])
