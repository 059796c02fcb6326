"""Prepare a document table for training: quality rules, near-duplicate removal,
benchmark decontamination, source mixing, and token records.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last
keep the columns of ``docs``.  ``run`` writes each stage's result and reads it back as
the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import decontamination, quality_rules, queries, simhash, source_mixing
from quarry.llm.shared import stored
from quarry.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    measured = stored(quality_rules.with_base_measures(docs), "quality-measures")
    return quality_rules.apply_quality_rules(measured).where("kept").select(*[f"`{c}`" for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within three bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token records of the mix, described one row each."""
    return queries.tokenized_records(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("source mix", mix),
    ("token records", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
