"""Table profiling: shapes, schemas, missing values, summaries, quantiles,
outliers, rates, correlations, standardisation and distribution data.

Every report is a long-form DataFrame computed with built-in aggregates, so
Spark combines partial results map-side and only one small row per group or
column travels through the shuffle.  NaN in floating columns is treated as
missing throughout (``nan_to_null``).
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import round_half_even
from quarry.operators.sequence import running_totals

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes NULL, so aggregates skip it as missing."""
    cols = []
    for name, dtype in df.dtypes:
        if dtype in ("double", "float"):
            cols.append(F.when(~F.isnan(F.col(name)), F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def _present(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    cond = F.col(c).isNotNull()
    if dtype in ("double", "float"):
        cond = cond & ~F.isnan(F.col(c))
    return cond


def unpivot_values(df: DataFrame, columns: list[str], keep: list[str] | None = None,
                   as_string: bool = False, name_col: str = "column_name",
                   value_col: str = "value") -> DataFrame:
    """Long form (keep..., column_name, value) of the listed columns."""
    keep = keep or []
    structs = [F.struct(F.lit(c).alias(name_col),
                        (F.col(c).cast("string") if as_string else F.col(c).cast("double")).alias(value_col))
               for c in columns]
    return df.select(*keep, F.inline(F.array(*structs)))


def table_shape(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(stage).alias("stage"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def schema_profile(df: DataFrame) -> DataFrame:
    """position, column_name, data_type and non-missing count per column."""
    counts = df.agg(*[F.count_if(_present(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.lit(t).alias("data_type"), F.col(f"c{i}").alias("non_null"))
            for i, (c, t) in enumerate(df.dtypes)]
    return counts.select(F.inline(F.array(*rows))).select(
        F.col("position").cast("int"), "column_name", "data_type", F.col("non_null").cast("bigint"))


def column_profile(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, null_count, null_pct and exact
    distinct_count of every column (empty strings are values)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count_if(~_present(df, c)).alias(f"n{i}"), F.count_distinct(F.col(c)).alias(f"d{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.lit(t).alias("data_type"), F.col(f"n{i}").alias("null_count"),
                     F.col(f"d{i}").alias("distinct_count"))
            for i, (c, t) in enumerate(df.dtypes)]
    return wide.select("_rows", F.inline(F.array(*rows))).select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("null_count").cast("bigint"),
        round_half_even(F.try_divide(F.col("null_count") * 100.0, F.col("_rows")), 2).alias("null_pct"),
        F.col("distinct_count").cast("bigint"))


def missing_counts(df: DataFrame, total_label: str | None = "*") -> DataFrame:
    """column_name, missing (NULL or NaN) per column, plus an optional total row."""
    wide = df.agg(*[F.count_if(~_present(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("missing"))
            for i, c in enumerate(df.columns)]
    if total_label is not None:
        total = sum((F.col(f"c{i}") for i in range(len(df.columns))), F.lit(0))
        rows.append(F.struct(F.lit(total_label).alias("column_name"), total.alias("missing")))
    return wide.select(F.inline(F.array(*rows))).select("column_name", F.col("missing").cast("bigint"))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with gaps: count and percentage (2 places, half to even), most first."""
    rows = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = missing_counts(df, total_label=None)
    return counts.where(F.col("missing") > 0).select(
        "column_name", F.col("missing").alias("missing_count"),
        round_half_even(F.col("missing") * 100.0 / rows, 2).alias("missing_pct"),
    ).orderBy(F.desc("missing_count"), "column_name")


def missing_shares(df: DataFrame) -> dict[str, float]:
    """Missing share per column.  One aggregate; the result is one number per
    column, so collecting it is bounded by the schema, not the data."""
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(~_present(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    n = row["_n"]
    return {c: (row[f"c{i}"] / n if n else 0.0) for i, c in enumerate(df.columns)}


def apply_missing_policy(df: DataFrame, drop_below: float = 0.05, impute_upto: float = 0.30,
                         shares: dict[str, float] | None = None) -> DataFrame:
    """Missing-share rule: under ``drop_below`` drop rows missing the column;
    up to ``impute_upto`` (inclusive) impute numerics with the exact median and
    strings with the mode (smallest on a tie), both taken after the row drop;
    above it drop the column.  Shares come from the input table."""
    shares = shares if shares is not None else missing_shares(df)
    types = dict(df.dtypes)
    drop_rows = [c for c, s in shares.items() if 0 < s < drop_below]
    impute = [c for c, s in shares.items() if drop_below <= s <= impute_upto and s > 0]
    drop_cols = [c for c, s in shares.items() if s > impute_upto]
    out = df
    for c in drop_rows:
        out = out.where(_present(out, c))
    if impute:
        fills = medians_and_modes(out, [c for c in impute if types[c] in NUMERIC_TYPES],
                                  [c for c in impute if types[c] not in NUMERIC_TYPES])
        cols = []
        for name in out.columns:
            if name in fills:
                v = F.col(name)
                if types[name] in ("double", "float"):
                    v = F.when(~F.isnan(v), v)
                cols.append(F.coalesce(v, F.lit(fills[name]).cast(types[name])).alias(name))
            else:
                cols.append(F.col(name))
        out = out.select(*cols)
    return out.drop(*drop_cols)


def describe_summary(df: DataFrame) -> DataFrame:
    """pandas-style describe of every column.  Numeric columns: count, mean,
    sample std, min, interpolated quartiles, max.  Others: count, distinct
    values, a most frequent value and its count."""
    types = dict(df.dtypes)
    numeric = [c for c in df.columns if types[c] in NUMERIC_TYPES]
    other = [c for c in df.columns if c not in numeric]
    clean = nan_to_null(df)
    parts = []
    if numeric:
        aggs = []
        for i, c in enumerate(numeric):
            x = F.col(c).cast("double")
            aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                     F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        wide = clean.agg(*aggs)
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                         F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                         F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                for i, c in enumerate(numeric)]
        quartiles = exact_quantiles(unpivot_values(clean, numeric), ["column_name"], [0.25, 0.5, 0.75])
        parts.append(wide.select(F.inline(F.array(*rows))).join(quartiles, "column_name", "left").select(
            "column_name", F.col("count").cast("bigint"), "mean", "std", "min",
            *[F.col("_q")[i].alias(q) for i, q in enumerate(("q25", "q50", "q75"))], "max",
            F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq")))
    if other:
        long = unpivot_values(clean, other, as_string=True).where(F.col("value").isNotNull())
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        per_col = per_value.groupBy("column_name").agg(
            F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
            F.max_by("value", "n").alias("top"), F.max("n").alias("freq"))
        names = clean.sparkSession.createDataFrame([(c,) for c in other], "column_name string")
        filled = names.join(per_col, "column_name", "left")
        parts.append(filled.select(
            "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            *[F.lit(None).cast("double").alias(k) for k in ("mean", "std", "min", "q25", "q50", "q75", "max")],
            F.col("unique").cast("bigint"), "top", F.col("freq").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    long = unpivot_values(df, columns, as_string=True).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def central_tendency(df: DataFrame, columns: list[str]) -> DataFrame:
    long = unpivot_values(nan_to_null(df.select(*columns)), columns).where(F.col("value").isNotNull())
    medians = exact_quantiles(long, ["column_name"], [0.5]).select("column_name", F.col("_q")[0].alias("median"))
    stats = long.groupBy("column_name").agg(F.avg("value").alias("mean")).join(medians, "column_name").join(modes(long), "column_name")
    return stats.select("column_name", "mean", "median", "mode",
                        ((F.col("mean") > F.col("median")) & (F.col("median") > F.col("mode"))).alias("right_skew"))


def exact_quantiles(long: DataFrame, group: list[str], probs: list[float], value: str = "value") -> DataFrame:
    """Interpolated quantiles of ``value`` per group: the group columns and ``_q``, an array.

    Rows are first counted per distinct value, then ranked by running totals in
    (group, value) order, so even a group with most of the rows is spread over
    tasks.  NULL values don't count; a NULL group is a group."""
    counts = long.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, [*group, "_v"], ["_n"])
    bounds = ranked.groupBy(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)]).agg(
        F.min(F.col("_n_cum") - F.col("_n")).alias("_start"), F.sum("_n").alias("_total"))
    same = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group)]
    joined = ranked.join(bounds, functools.reduce(Column.__and__, same))
    after = F.col("_n_cum") - F.col("_start")

    def at(rank: Column) -> Column:
        return F.max(F.when((after - F.col("_n") <= rank) & (rank < after), F.col("_v")))

    places = [F.lit(p) * (F.col("_total") - 1) for p in probs]
    picked = joined.groupBy(*group, "_total").agg(
        *[at(F.floor(x)).alias(f"_a{i}") for i, x in enumerate(places)], *[at(F.ceil(x)).alias(f"_b{i}") for i, x in enumerate(places)])
    values = [F.when(F.floor(x) == F.ceil(x), F.col(f"_a{i}")).otherwise(
        (F.ceil(x) - x) * F.col(f"_a{i}") + (x - F.floor(x)) * F.col(f"_b{i}")) for i, x in enumerate(places)]
    return picked.select(*group, F.array(*values).alias("_q"))


def modes(long: DataFrame) -> DataFrame:
    """The most frequent value per column of a long (column_name, value) table, the
    smallest on a tie, from counts per distinct value."""
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("mode"))


def medians_and_modes(df: DataFrame, numeric: list[str], other: list[str] = ()) -> dict[str, float | str | None]:
    """The exact median of each numeric column and the mode of each other one, as text.
    NaN counts as missing; a column without values has None.  One value per column
    reaches the driver."""
    found = dict.fromkeys([*numeric, *other])
    if numeric:
        long = unpivot_values(nan_to_null(df.select(*numeric)), list(numeric))
        found |= {r["column_name"]: r["_q"][0] for r in exact_quantiles(long, ["column_name"], [0.5]).collect()}
    if other:
        found |= {r["column_name"]: r["mode"] for r in modes(unpivot_values(df, list(other), as_string=True)).collect()}
    return found


def iqr_fences(long: DataFrame, k: float = 1.5, approx_accuracy: int | None = None,
               group: list[str] | None = None) -> DataFrame:
    """q1, q3 and fences per (group..., column_name) of a long (column_name, value) table."""
    group = (group or []) + ["column_name"]
    probs = [0.25, 0.75]
    if approx_accuracy:
        quartiles = long.groupBy(*group).agg(F.percentile_approx("value", F.array(*map(F.lit, probs)), approx_accuracy).alias("_q"))
    else:
        quartiles = exact_quantiles(long, group, probs)
    return quartiles.select(
        *group, F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("q3")
    ).withColumn("lower_fence", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))) \
     .withColumn("upper_fence", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))


def iqr_outliers(df: DataFrame, columns: list[str], k: float = 1.5,
                 approx_accuracy: int | None = None) -> DataFrame:
    """Count values strictly outside the 1.5 x IQR fences, per column.  The
    fence table has one row per column, so its broadcast is bounded by the
    column list."""
    long = unpivot_values(nan_to_null(df.select(*columns)), columns).where(F.col("value").isNotNull())
    fences = iqr_fences(long, k, approx_accuracy)
    counted = long.join(F.broadcast(fences), "column_name").groupBy(
        "column_name", "q1", "q3", "lower_fence", "upper_fence").agg(
        F.count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")))
        .alias("outliers"))
    return counted


def rate_by_key(df: DataFrame, keys: list[str], target: str) -> DataFrame:
    structs = [F.struct(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("key_value")) for k in keys]
    long = df.select(F.col(target).cast("double").alias("_t"), F.inline(F.array(*structs)))
    return long.groupBy("key_column", "key_value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_t").alias("rate"))


def rate_by_two_keys(df: DataFrame, key1: str, key2: str, target: str) -> DataFrame:
    """Rate for every combination of the two keys' levels, empty ones included."""
    rates = df.where(F.col(key1).isNotNull() & F.col(key2).isNotNull()).groupBy(key1, key2).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(target).cast("double")).alias("rate"))
    seconds = rates.agg(F.collect_set(key2)).scalar()  # levels, as many as the result has per first key
    pairs = rates.select(key1).distinct().select(key1, F.explode(seconds).alias(key2))
    return pairs.join(rates, [key1, key2], "left").select(key1, key2, F.coalesce("n", F.lit(0)).alias("n"), "rate")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both are present, in
    one aggregate.  A constant column gives NULL (division by a zero spread
    yields NULL rather than an error)."""
    clean = nan_to_null(df.select(*[F.col(c).cast("double").alias(c) for c in columns]))
    aggs = []
    pairs = list(itertools.combinations(range(len(columns)), 2))
    for i, j in pairs:
        x, y = F.col(columns[i]), F.col(columns[j])
        both = x.isNotNull() & y.isNotNull()
        xm, ym = F.when(both, x), F.when(both, y)
        aggs.append(F.try_divide(F.covar_pop(xm, ym), F.stddev_pop(xm) * F.stddev_pop(ym)).alias(f"r{i}_{j}"))
    for i, c in enumerate(columns):
        aggs.append(F.when(F.var_pop(c) > 0, F.lit(1.0)).alias(f"d{i}"))
    wide = clean.agg(*aggs)
    rows = []
    for i, ci in enumerate(columns):
        for j, cj in enumerate(columns):
            if i == j:
                r = F.col(f"d{i}")
            else:
                a, b = min(i, j), max(i, j)
                r = F.col(f"r{a}_{b}")
            # Clamp rounding overshoot to [-1, 1]; greatest/least skip NULLs, so keep NULL explicitly.
            clamped = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
            rows.append(F.struct(F.lit(ci).alias("col1"), F.lit(cj).alias("col2"), clamped.alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def strongest_correlations(matrix: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    pos = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    upper = matrix.select("col1", "col2", "r", pos[F.col("col1")].alias("i"), pos[F.col("col2")].alias("j")) \
        .where((F.col("i") < F.col("j")) & F.col("r").isNotNull())
    top = upper.orderBy(F.desc(F.abs("r")), "i", "j").limit(n)
    # Over at most n rows.
    w = Window.orderBy(F.desc(F.abs("r")), "i", "j")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "col1", "col2", "r")


def zscore(df: DataFrame, columns: list[str], suffix: str = "_z") -> DataFrame:
    """Add (x - mean) / population std for each column; a zero std counts as 1."""
    clean = nan_to_null(df.select(*columns))
    stats = clean.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in columns])
    out = df
    for c in columns:
        m = stats.select(f"m_{c}").scalar()
        s = stats.select(F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}"))).scalar()
        v = F.col(c)
        if dict(df.dtypes)[c] in ("double", "float"):
            v = F.when(~F.isnan(v), v)
        out = out.withColumn(c + suffix, (v - m) / s)
    return out


def zscore_summary(scored: DataFrame, columns: list[str], suffix: str = "_z") -> DataFrame:
    long = scored.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"),
                 F.col(c + suffix).alias("z")) for c in columns])))
    long = long.select("column_name", F.when(~F.isnan("x"), F.col("x")).alias("x"), "z")
    return long.groupBy("column_name").agg(
        F.avg("x").alias("mean_before"), F.stddev_samp("x").alias("std_before"),
        F.avg("z").alias("mean_after"), F.stddev_samp("z").alias("std_after"))


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of x in ``bins`` equal-width bins on [lo, hi], hi in the
    last bin.  The floor estimate is corrected against the bin edges computed
    the same way as they are reported (lo + (i-1)w <= x < lo + iw)."""
    w = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor(F.try_divide(x - lo, w)) + 1, F.lit(1)), F.lit(bins))
    guess = F.coalesce(guess, F.lit(1))
    lower = lo + (guess - 1) * w
    upper = lo + guess * w
    fixed = F.when((x < lower) & (guess > 1), guess - 1) \
        .when((x >= upper) & (guess < bins), guess + 1).otherwise(guess)
    return fixed.cast("int")


def histogram(long: DataFrame, bins: int = 30, series_col: str = "series") -> DataFrame:
    """Equal-width histogram per series of a long (series, value) table, empty
    bins included.  Min and max come from one small aggregate per series."""
    clean = long.where(F.col("value").isNotNull())
    stats = clean.groupBy(series_col).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    binned = clean.join(F.broadcast(stats), series_col).select(
        series_col, equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
    counts = binned.groupBy(series_col, "bin").agg(F.count(F.lit(1)).alias("count"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = stats.select(series_col, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(series_col, F.col("bin").cast("int"),
                       (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                       (F.col("lo") + F.col("bin") * w).alias("upper"))
    return grid.join(counts, [series_col, "bin"], "left").select(
        series_col, "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def box_stats(df: DataFrame, columns: list[str], by: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per column, over all rows (``by``
    NULL) and per level of ``by``.  Each row is sent to its own group and to
    the all-rows group, so a single grouped pass covers both."""
    long = unpivot_values(nan_to_null(df.select(by, *columns)), columns, keep=[by]).where(
        F.col("value").isNotNull())
    grouped = long.select("column_name", "value", F.explode(
        F.array(F.struct(F.col(by).alias("g"), F.lit(False).alias("all")),
                F.struct(F.lit(None).cast(dict(df.dtypes)[by]).alias("g"), F.lit(True).alias("all")))
    ).alias("grp")).select("column_name", "value", F.col("grp.g").alias(by), F.col("grp.all").alias("_all"))
    q = exact_quantiles(grouped, ["column_name", by, "_all"], [0.25, 0.5, 0.75]).select(
        "column_name", by, "_all", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    q = q.select(*[F.col(c).alias("_q_" + c) if c in ("column_name", by, "_all") else F.col(c)
                   for c in q.columns])
    cond = ((grouped["column_name"] == q["_q_column_name"]) & (grouped["_all"] == q["_q__all"])
            & grouped[by].eqNullSafe(q["_q_" + by]))
    # One row per column and level.  Left to its estimates, Spark may broadcast the values instead.
    joined = grouped.join(F.broadcast(q), cond)
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    out = joined.groupBy(F.col("_q_column_name").alias("column_name"), F.col("_q_" + by).alias(by),
                         "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    return out


def _kernel_sums(points):
    """Of rows (column_name, cls, value, n, lo, hi, h), the sums of Gaussian kernels on each
    column's grid, one row per column, class and grid point of the partition."""
    def run(batches):
        import numpy as np
        import pandas as pd
        sums, grids = {}, {}
        for batch in batches:
            for key, rows in batch.groupby(["column_name", "cls"]):
                lo, hi, h = rows[["lo", "hi", "h"]].iloc[0].astype(float)
                grid = grids.setdefault(key, np.linspace(lo, hi, points))
                total = sums.setdefault(key, np.zeros(points))
                values, times = rows["value"].to_numpy(float), rows["n"].to_numpy(float)
                step = max(1, 2_000_000 // points)
                for at in range(0, len(values) if h > 0 and np.isfinite(h) else 0, step):
                    u = (grid[:, None] - values[None, at:at + step]) / h
                    total += np.exp(-0.5 * u * u) @ times[at:at + step]
        for (column, cls), total in sums.items():
            yield pd.DataFrame({"column_name": column, "cls": cls, "point": np.arange(1, points + 1, dtype=np.int32),
                                "x": grids[column, cls], "ksum": total})
    return run


def class_density(df: DataFrame, columns: list[str], by: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each column per class of ``by`` on a common
    grid of ``points`` from the column's min to max (Scott bandwidth
    std * n^(-1/5) per class, scaled by the class share).

    The data are first reduced to (column, class, distinct value, count).
    Kernel sums are additive, so every partition of these rows adds up its own with
    NumPy, and only its sums on the grid are shuffled.
    """
    long = unpivot_values(nan_to_null(df.select(by, *columns)), columns, keep=[by]).where(
        F.col("value").isNotNull() & F.col(by).isNotNull()).withColumnRenamed(by, "cls")
    per_class = long.groupBy("column_name", "cls").agg(
        F.count(F.lit(1)).alias("n_s"), F.stddev_samp("value").alias("sd"))
    per_col = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    params = per_class.join(per_col, "column_name").select(
        "column_name", "cls", "n_s", "n", "lo", "hi",
        (F.col("sd") * F.pow(F.col("n_s").cast("double"), F.lit(-0.2))).alias("h"))
    distinct = long.groupBy("column_name", "cls", "value").agg(F.count(F.lit(1)).alias("n"))
    work = distinct.join(F.broadcast(params.select("column_name", "cls", "lo", "hi", "h")),
                         ["column_name", "cls"]).select(
        "column_name", "cls", "value", "n", "lo", "hi", "h")
    schema = "column_name string, cls int, point int, x double, ksum double"
    partial = work.mapInPandas(_kernel_sums(points), schema)
    summed = partial.groupBy("column_name", "cls", "point").agg(
        F.first("x").alias("x"), F.sum("ksum").alias("ksum"))
    norm = 1.0 / (2.0 * 3.141592653589793) ** 0.5
    out = summed.join(F.broadcast(params), ["column_name", "cls"]).select(
        "column_name", F.col("cls").alias(by), "point", "x",
        (F.col("n_s") / F.col("n") * F.try_divide(F.col("ksum") * F.lit(norm), F.col("n_s") * F.col("h")))
        .alias("density"))
    return out


def pair_density(df: DataFrame, columns: list[str], by: str, bins: int = 20) -> DataFrame:
    """2-D binned counts for each column pair (x before y) and class.  Bins
    come from each column's min and max (one small aggregate); the pairs are
    exploded per row and counted with a map-side partial aggregate."""
    clean = nan_to_null(df.select(by, *[F.col(c).cast("double").alias(c) for c in columns]))
    stats = clean.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                      *[F.max(c).alias(f"hi_{c}") for c in columns])
    binned = clean.select(by, *[
        F.when(F.col(c).isNotNull(), equal_width_bin(
            F.col(c), stats.select(f"lo_{c}").scalar(), stats.select(f"hi_{c}").scalar(), bins)).alias(c)
        for c in columns])
    pairs = [F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                      F.col(a).alias("bin_x"), F.col(b).alias("bin_y"))
             for a, b in itertools.combinations(columns, 2)]
    long = binned.select(by, F.inline(F.array(*pairs))).where(
        F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
    return long.groupBy("col_x", "col_y", by, "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count"))
