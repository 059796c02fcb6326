"""The operators applied to whole tables of a folder: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (decontamination, licence_scan, line_dedup, quality_rules, sequence_packing,
                        simhash, source_mixing, substring_dedup, token_records, url_filter)
from quarry.llm.shared import new_folder, stored
from quarry.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenized_records(docs: DataFrame) -> DataFrame:
    """Write the token records of ``docs`` to a new shared folder and describe each
    record from what the files hold."""
    spark = docs.sparkSession
    index = token_records.write_token_records(
        docs, new_folder(spark, "token-records"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), end_id=1)
    return token_records.with_checksums(token_records.with_starts(index)).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file", "offset")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document in binary records."""
    return tokenized_records(_table(spark, tables_dir, "documents"))


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word passages of earlier ones, as a digest."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    measured = stored(quality_rules.with_base_measures(_table(spark, tables_dir, "documents")).drop("text"), "quality-measures")
    return quality_rules.apply_quality_rules(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document that has a licence notice."""
    return licence_scan.scan_licences(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def uncommon_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that ten or more documents have, as a digest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_common_lines(docs, line_dedup.build_index(docs, least_docs=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of one and a half times all words takes of every document."""
    return source_mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items found."""
    return decontamination.find_benchmark_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).drop("_row_key")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.filter_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2,048 tokens."""
    pieces = sequence_packing.token_pieces(
        _table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), capacity=2048, end_id=0)
    checked = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return sequence_packing.pack(checked, capacity=2048)
