"""Plain SQL statements of what the passenger profiling jobs return, for
cross-checking with DuckDB over a table named ``passengers``.  On these tables
the missing-share rule drops deck, drops rows missing embarked or
embark_town, and imputes age with the median of the remaining rows."""

import itertools

CLEAN_CTE = """
WITH raw AS (SELECT * REPLACE (CASE WHEN isnan(age) THEN NULL ELSE age END AS age) FROM passengers),
kept AS (SELECT * FROM raw WHERE embarked IS NOT NULL AND embark_town IS NOT NULL),
clean AS (
  SELECT passenger_id, survived, pclass, sex, coalesce(age, (SELECT median(age) FROM kept)) AS age,
         sibsp, parch, fare, embarked, class, who, adult_male, embark_town, alive, alone
  FROM kept)
"""

MISSING_VALUE_POLICY_SQL = CLEAN_CTE + "SELECT * FROM clean"

TABLE_SHAPE_SQL = CLEAN_CTE + """
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows, 16 AS n_columns FROM passengers
UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT), 15 FROM clean
"""

_COLUMNS = [("passenger_id", "bigint"), ("survived", "int"), ("pclass", "int"), ("sex", "string"),
            ("age", "double"), ("sibsp", "int"), ("parch", "int"), ("fare", "double"),
            ("embarked", "string"), ("class", "string"), ("who", "string"), ("adult_male", "boolean"),
            ("deck", "string"), ("embark_town", "string"), ("alive", "string"), ("alone", "boolean")]


def _present(c, t):
    return f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL" + (f" AND NOT isnan(\"{c}\"))" if t == "double" else ")")


SCHEMA_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST({_present(c, t)} AS BIGINT) AS non_null FROM passengers"
    for i, (c, t) in enumerate(_COLUMNS))

NULL_COUNTS_SQL = "WITH m AS (\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - {_present(c, t)} AS BIGINT) AS missing FROM passengers"
    for c, t in _COLUMNS) + """)
SELECT column_name, missing FROM m
UNION ALL SELECT '*', CAST(sum(missing) AS BIGINT) FROM m
"""

MISSING_REPORT_SQL = "WITH m AS (\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - {_present(c, t)} AS BIGINT) AS missing_count, "
    f"count(*) AS n FROM passengers" for c, t in _COLUMNS) + """)
SELECT column_name, missing_count, round_even(100.0 * missing_count / n * 100, 0) / 100 AS missing_pct
FROM m WHERE missing_count > 0 ORDER BY missing_count DESC, column_name
"""

DISTINCT_LEVELS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM passengers WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\""
    for c in ["sex", "embarked", "class", "who", "deck", "embark_town", "alive"])

CENTRAL_TENDENCY_SQL = CLEAN_CTE + "\nUNION ALL ".join(f"""
SELECT '{c}' AS column_name, avg({c}) AS mean, median({c}) AS median,
       (SELECT {c} FROM clean GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode,
       avg({c}) > median({c}) AND median({c}) > (SELECT {c} FROM clean GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS right_skew
FROM clean""" for c in ["age", "fare"])

IQR_OUTLIERS_SQL = CLEAN_CTE + "\nUNION ALL ".join(f"""
SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM clean WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM clean)""" for c in ["age", "fare"])

SURVIVAL_RATE_BY_KEY_SQL = CLEAN_CTE + """
SELECT 'sex' AS key_column, sex AS key_value, count(*) AS n, avg(survived) AS rate FROM clean GROUP BY sex
UNION ALL
SELECT 'pclass', CAST(pclass AS VARCHAR), count(*), avg(survived) FROM clean GROUP BY pclass
"""

SURVIVAL_RATE_BY_TWO_KEYS_SQL = CLEAN_CTE + """
SELECT s.sex, p.pclass, CAST(count(c.survived) AS BIGINT) AS n, avg(c.survived) AS rate
FROM (SELECT DISTINCT sex FROM clean) s CROSS JOIN (SELECT DISTINCT pclass FROM clean) p
LEFT JOIN clean c ON c.sex = s.sex AND c.pclass = p.pclass
GROUP BY s.sex, p.pclass
"""

_CORR = ["survived", "pclass", "age", "sibsp", "parch", "fare"]


def _r(a, b):
    if a == b:
        return f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END"
    return (f"covar_pop({a}, {b}) / nullif(stddev_pop(CASE WHEN {b} IS NOT NULL THEN {a} END)"
            f" * stddev_pop(CASE WHEN {a} IS NOT NULL THEN {b} END), 0)")


CORRELATION_MATRIX_SQL = CLEAN_CTE + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col1, '{b}' AS col2, CASE WHEN ({_r(a, b)}) IS NOT NULL "
    f"THEN least(greatest({_r(a, b)}, -1.0), 1.0) END AS r FROM clean"
    for a in _CORR for b in _CORR)

STRONGEST_CORRELATIONS_SQL = CLEAN_CTE + ", m AS (\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col1, '{b}' AS col2, {i} AS i, {j} AS j, {_r(a, b)} AS r FROM clean"
    for (i, a), (j, b) in itertools.combinations(list(enumerate(_CORR)), 2)) + """)
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, i, j) AS INTEGER) AS rank, col1, col2, r
FROM m WHERE r IS NOT NULL ORDER BY abs(r) DESC, i, j LIMIT 5
"""

_Z_CTE = CLEAN_CTE + """
, st AS (SELECT avg(age) AS ma, coalesce(nullif(stddev_pop(age), 0), 1) AS sa,
                avg(fare) AS mf, coalesce(nullif(stddev_pop(fare), 0), 1) AS sf FROM clean),
z AS (SELECT age, fare, (age - ma) / sa AS age_z, (fare - mf) / sf AS fare_z FROM clean, st)
"""

ZSCORE_SUMMARY_SQL = _Z_CTE + """
SELECT 'age' AS column_name, avg(age) AS mean_before, stddev_samp(age) AS std_before,
       avg(age_z) AS mean_after, stddev_samp(age_z) AS std_after FROM z
UNION ALL
SELECT 'fare', avg(fare), stddev_samp(fare), avg(fare_z), stddev_samp(fare_z) FROM z
"""

HISTOGRAM_BINS_SQL = _Z_CTE + """
, long AS (SELECT 'age' AS series, age AS v FROM z UNION ALL SELECT 'fare', fare FROM z
           UNION ALL SELECT 'age_z', age_z FROM z UNION ALL SELECT 'fare_z', fare_z FROM z),
mm AS (SELECT series, min(v) AS lo, max(v) AS hi FROM long GROUP BY series),
bins AS (SELECT series, CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 30.0) AS lower,
                lo + b * ((hi - lo) / 30.0) AS upper, hi
         FROM mm, range(1, 31) t(b))
SELECT b.series, b.bin, b.lower, b.upper,
       CAST(count(l.v) AS BIGINT) AS count
FROM bins b LEFT JOIN long l ON l.series = b.series AND l.v >= b.lower
     AND (l.v < b.upper OR (b.bin = 30 AND l.v <= b.hi))
GROUP BY b.series, b.bin, b.lower, b.upper
"""

BOX_STATS_SQL = CLEAN_CTE + """
, long AS (SELECT 'age' AS column_name, pclass, age AS v FROM clean UNION ALL SELECT 'fare', pclass, fare FROM clean),
g AS (SELECT column_name, pclass, v FROM long UNION ALL SELECT column_name, NULL, v FROM long),
q AS (SELECT column_name, pclass, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM g GROUP BY column_name, pclass)
SELECT q.column_name, q.pclass, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM g JOIN q ON g.column_name = q.column_name AND g.pclass IS NOT DISTINCT FROM q.pclass
GROUP BY q.column_name, q.pclass, q.q1, q.median, q.q3
"""

CLASS_DENSITY_SQL = CLEAN_CTE + """
, long AS (SELECT 'age' AS column_name, survived, age AS v FROM clean
           UNION ALL SELECT 'fare', survived, fare FROM clean),
col AS (SELECT column_name, count(*) AS n, min(v) AS lo, max(v) AS hi FROM long GROUP BY column_name),
cls AS (SELECT column_name, survived, count(*) AS n_s, stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM long GROUP BY column_name, survived),
grid AS (SELECT column_name, CAST(p AS INTEGER) AS point,
                CASE WHEN p = 200 THEN hi ELSE lo + (p - 1) * (hi - lo) / 199.0 END AS x FROM col, range(1, 201) t(p))
SELECT g.column_name, c.survived, g.point, g.x,
       c.n_s / k.n * (1.0 / (c.n_s * c.h)) * sum(exp(-0.5 * pow((g.x - l.v) / c.h, 2)) / sqrt(2 * pi())) AS density
FROM grid g JOIN cls c ON c.column_name = g.column_name JOIN col k ON k.column_name = g.column_name
JOIN long l ON l.column_name = g.column_name AND l.survived = c.survived
GROUP BY g.column_name, c.survived, g.point, g.x, c.n_s, k.n, c.h
"""

_PAIR = ["pclass", "age", "sibsp", "parch", "fare"]


def _bin(c):
    return (f"CASE WHEN {c} >= (SELECT max({c}) FROM clean) THEN 20 ELSE least(20, 1 + CAST(floor(({c} - "
            f"(SELECT min({c}) FROM clean)) / (((SELECT max({c}) FROM clean) - (SELECT min({c}) FROM clean)) / 20.0)) AS INTEGER)) END")


PAIR_DENSITY_SQL = CLEAN_CTE + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_x, '{b}' AS col_y, survived, {_bin(a)} AS bin_x, {_bin(b)} AS bin_y, "
    f"CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY ALL"
    for a, b in itertools.combinations(_PAIR, 2))

_LISTING_COLUMNS = [("seq", "bigint"), ("title", "string"), ("price", "string"), ("star_rating", "string"),
                    ("availability", "string"), ("category", "string"), ("scraped_at", "timestamp")]

PROFILE_LISTING_FEED_SQL = "\nUNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"round_even(100.0 * (count(*) - count({c})) / count(*) * 100, 0) / 100 AS null_pct, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM listing_feed"
    for i, (c, t) in enumerate(_LISTING_COLUMNS))
