"""Help-centre corpus: scan files into documents, attach stored vectors, and
encode texts with a caller-supplied encoder or the built-in hashed encoder."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.operators.retrieval import l2_norm, terms

DOC_FILE_PATTERN = r"(?s)^doc_.*\.txt$"


def scan_corpus(files: DataFrame, path_col: str = "path", content_col: str = "content",
                name_pattern: str = DOC_FILE_PATTERN) -> DataFrame:
    """One document per file whose name matches ``doc_*.txt``; text is the
    content without surrounding white space; blank files are skipped."""
    name = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    text = strip_ws(F.col(content_col))
    docs = files.select(name.alias("source"), text.alias("text")).where(
        F.col("source").rlike(name_pattern) & (F.length("text") > 0))
    return docs.select(F.regexp_replace("source", r"\.txt$", "").alias("doc_id"), "text", "source")


def read_corpus_folder(spark, folder: str, pattern: str = "doc_*.txt") -> DataFrame:
    """(path, content) of every file under ``folder`` whose name matches
    ``pattern``, one row per file (whole text), ready for :func:`scan_corpus`."""
    files = spark.read.option("wholetext", "true").option("pathGlobFilter", pattern).option(
        "recursiveFileLookup", "true").text(folder)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def build_index(docs: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(index, missing): documents joined to their stored vectors with the
    vector norm, and the documents that have no vector."""
    index = docs.join(vectors.select("doc_id", "embedding"), "doc_id").select(
        "doc_id", F.col("text").alias("document"), "source", "embedding", l2_norm(F.col("embedding")).alias("norm"))
    missing = docs.join(vectors.select("doc_id"), "doc_id", "left_anti").select("doc_id", "source")
    return index, missing


def hashed_term_vectors(df: DataFrame, text_col: str, out_col: str = "embedding", dim: int = 32) -> DataFrame:
    """Offline encoder: term counts hashed into ``dim`` buckets (MLlib's
    HashingTF, in the JVM), L2-normalised, as array<float>."""
    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array

    tmp = df.withColumn("_terms", terms(F.col(text_col)))
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=dim).transform(tmp)
    normed = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
    return normed.withColumn(out_col, vector_to_array("_unit", "float32")).drop("_terms", "_tf", "_unit")


def letter_counts(text: Column) -> Column:
    """A plain encoder for trying out searches: how often each letter a to z occurs, in either case."""
    return F.array(*[(F.length(text) - F.length(F.translate(text, c + c.upper(), ""))).cast("float") for c in string.ascii_lowercase])


def encoder_udf(make_encoder: Callable[[], Callable], dim: int, batch_size: int = 256):
    """Wrap a caller-supplied sentence encoder for batched inference.

    ``make_encoder()`` runs once per Python worker and returns a function from a
    NumPy array of strings to a (rows, dim) array.  Spark feeds it Arrow
    batches of ``batch_size`` rows.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, FloatType

    def load():
        encode = make_encoder()

        def predict(texts):
            import numpy as np
            return np.asarray(encode(texts), dtype=np.float32).reshape(len(texts), dim)

        return predict

    return predict_batch_udf(load, return_type=ArrayType(FloatType()), batch_size=batch_size)
