"""Profiling jobs over the passengers table: snapshot, gaps, cleaning by the
missing-share rule, and the statistics reports computed on the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import profiling as prof
from quarry.session import output_path
from quarry.sources.sinks import write_table
from quarry.sources.snapshot import write_csv_snapshot
from quarry.sources.tables import read_table

CATEGORICAL = ["sex", "embarked", "class", "who", "deck", "embark_town", "alive"]
CORRELATED = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
PAIR_COLUMNS = ["pclass", "age", "sibsp", "parch", "fare"]
SPREAD = ["age", "fare"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir or output_path(spark, 'profile')}/{name}"


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers")


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passengers table cleaned by the missing-share rule (not written)."""
    return prof.apply_missing_policy(passengers(spark, tables_dir))


def passenger_csv_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_csv_snapshot(passengers(spark, tables_dir), _out(spark, out_dir, "passengers_snapshot_csv"))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = passengers(spark, tables_dir)
    return prof.table_shape(raw, "raw").unionByName(prof.table_shape(prof.apply_missing_policy(raw), "clean"))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.schema_profile(passengers(spark, tables_dir))


def describe_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.describe_summary(passengers(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.missing_counts(passengers(spark, tables_dir))


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.missing_report(passengers(spark, tables_dir))


def missing_value_policy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_table(cleaned(spark, tables_dir), _out(spark, out_dir, "passengers_clean"))


def distinct_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.distinct_levels(passengers(spark, tables_dir), CATEGORICAL)


def central_tendency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.central_tendency(cleaned(spark, tables_dir), SPREAD)


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.iqr_outliers(cleaned(spark, tables_dir), SPREAD)


def approx_iqr_outliers(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """As iqr_outliers with quartiles from a mergeable sketch (rank error at
    most 1/accuracy of the rows), for tables too large for exact quantiles."""
    return prof.iqr_outliers(cleaned(spark, tables_dir), SPREAD, approx_accuracy=accuracy)


def survival_rate_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.rate_by_key(cleaned(spark, tables_dir), ["sex", "pclass"], "survived")


def survival_rate_by_two_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.rate_by_two_keys(cleaned(spark, tables_dir), "sex", "pclass", "survived")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.correlation_matrix(cleaned(spark, tables_dir), CORRELATED)


def strongest_correlations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    matrix = prof.correlation_matrix(cleaned(spark, tables_dir), CORRELATED)
    return prof.strongest_correlations(matrix, CORRELATED, n)


def zscored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.zscore(cleaned(spark, tables_dir), SPREAD)


def zscore_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    scored = write_table(zscored(spark, tables_dir), _out(spark, out_dir, "passengers_scaled"))
    return prof.zscore_summary(scored, SPREAD)


def histogram_bins(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    scored = zscored(spark, tables_dir)
    series = SPREAD + [c + "_z" for c in SPREAD]
    long = prof.unpivot_values(scored, series, name_col="series")
    return prof.histogram(long, bins)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.box_stats(cleaned(spark, tables_dir), SPREAD, "pclass")


def class_density(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    return prof.class_density(cleaned(spark, tables_dir), SPREAD, "survived", points)


def pair_density(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return prof.pair_density(cleaned(spark, tables_dir), PAIR_COLUMNS, "survived", bins)


def profile_listing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.column_profile(read_table(spark, tables_dir, "listing_feed"))


def passenger_profile_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole profiling job: CSV snapshot, missing report, cleaned table and the
    statistics reports, each written as its own table.  Returns the cleaned table."""
    snap = passenger_csv_snapshot(spark, tables_dir, out_dir)
    write_table(prof.missing_report(snap), _out(spark, out_dir, "missing_report"))
    clean = write_table(prof.apply_missing_policy(snap), _out(spark, out_dir, "passengers_clean"))
    reports = {
        "iqr_outliers": prof.iqr_outliers(clean, SPREAD),
        "central_tendency": prof.central_tendency(clean, SPREAD),
        "survival_rate_by_key": prof.rate_by_key(clean, ["sex", "pclass"], "survived"),
        "survival_rate_by_two_keys": prof.rate_by_two_keys(clean, "sex", "pclass", "survived"),
        "correlation_matrix": prof.correlation_matrix(clean, CORRELATED),
    }
    for name, df in reports.items():
        write_table(df, _out(spark, out_dir, name))
    scored = write_table(prof.zscore(clean, SPREAD), _out(spark, out_dir, "passengers_scaled"))
    write_table(prof.zscore_summary(scored, SPREAD), _out(spark, out_dir, "zscore_summary"))
    return clean
