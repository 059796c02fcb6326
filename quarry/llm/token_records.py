"""Token ids in length-delimited binary records, with an index for shuffled reads.

A record is the payload's length (8 bytes), the masked CRC-32 of those 8 bytes, the
payload (little-endian ids, 2 or 4 bytes each) and the payload's masked CRC-32.
Records lie in files in ascending order of the documents' ids.  The index, a Parquet
table, has each record's file and offset, so that records can be read in any order.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shared import schema_with
from quarry.sources.files import file_system

HEAD, TAIL = "<QI", "<I"
HEAD_BYTES, TAIL_BYTES = 12, 4
#: Words whose ids a worker remembers; beyond that it starts afresh.
MOST_CACHED_WORDS = 250_000

#: A word of Latin letters, perhaps followed by punctuation that can't belong to it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"([{_LETTERS}]+)([!-&(-/:-@\\[-`{{-~]*)").fullmatch
_PROBES = ("The", "word,", "Élan!", "naïve).", "Straße", "x<|")


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that a checksum over data that holds checksums stays useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class WordTokenizer(dict):
    """Packed ids by white-space-free word, each encoded once.

    Only for tokenizers that neither join words nor keep the white space between
    them; ``encode`` then equals encoding the whole text.  Where probes show that the
    tokenizer lower-cases and parts letters from punctuation, plain words go straight
    to its model, which saves most of the work for words not seen before.
    """

    def __init__(self, path: str, kind: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer, self.kind, self.parts_words = Tokenizer.from_file(path), kind, True
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.parts_words = all(self[w.encode()] == self._whole(w) for w in _PROBES)
        self.clear()

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def _whole(self, word: str) -> bytes:
        return self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _by_parts(self, letters: str, marks: str) -> bytes:
        stem = letters.lower()
        if marks or stem != letters:  # a form of a word that may be known
            return self[stem.encode()] + (self[marks.encode()] if marks else b"")
        spelt = stem if stem.isascii() else stem.translate(self.spelling)
        return self._packed([t.id for t in self.tokenizer.model.tokenize(spelt)])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MOST_CACHED_WORDS:
            self.clear()
        text = word.decode()
        plain = _PLAIN(text) if self.parts_words and len(word) <= 64 else None
        packed = self._by_parts(*plain.groups()) if plain else self._whole(text)
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@functools.cache
def _tokenizer(path: str, kind: str) -> WordTokenizer:
    """This worker's tokenizer, kept for the later tasks that it runs."""
    return WordTokenizer(path, kind)


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = 1, wide: bool = False,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write records and index below ``folder``.

    Null texts count as empty; repeated ids get a record each.  ``wide`` stores ids in
    4 bytes, for vocabularies over 65,536.  Returns the index: the id, part, file,
    offset, n_tokens and part_start (tokens before it in its file).
    """
    kind = "<u4" if wide else "<u2"
    end = b"" if end_id is None else np.array([end_id], kind).tobytes()
    names = ["part", "file", "offset", "n_tokens", "part_start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, tokenizer, out, at, before = TaskContext.get(), _tokenizer(tokenizer_path, kind), None, 0, 0
        part = context.partitionId()
        file = f"{folder}/records/part-{part:06d}.bin"
        fs, path = file_system(file)
        unfinished = f"{path}.{context.taskAttemptId()}"
        for batch in batches:
            if out is None:
                fs.create_dir(path.rpartition("/")[0])
                out = fs.open_output_stream(unfinished)
            rows = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                data = tokenizer.encode(text or b"") + end
                length = struct.pack("<Q", len(data))
                out.write(struct.pack(HEAD, len(data), masked_checksum(length)) + data + struct.pack(TAIL, masked_checksum(data)))
                n = len(data) // int(kind[-1])
                rows.append((part, file, at, n, before))
                at, before = at + HEAD_BYTES + len(data) + TAIL_BYTES, before + n
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.record_batch([batch.column(0), *columns], [id_col, *names])
        if out is not None:
            out.close()
            fs.move(unfinished, path)  # a rerun task puts the same file in its place

    schema = schema_with(docs.select(id_col), "part int, file string, offset long, n_tokens long, part_start long")
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def _payloads(batch: pa.RecordBatch, opened: dict) -> Iterator[bytes]:
    """The payloads that index rows point to, checked; keeps the last file open."""
    for file, offset in zip(batch.column("file").to_pylist(), batch.column("offset").to_pylist()):
        if file not in opened:
            opened.clear()
            fs, path = file_system(file)
            opened[file] = fs.open_input_file(path)
        source = opened[file]
        source.seek(offset)
        head = source.read(HEAD_BYTES)
        length, check = struct.unpack(HEAD, head)
        if check != masked_checksum(head[:8]):
            raise ValueError(f"damaged length at {offset} in {file}")
        data = source.read(length + TAIL_BYTES)
        if struct.unpack(TAIL, data[length:])[0] != masked_checksum(data[:length]):
            raise ValueError(f"damaged record at {offset} in {file}")
        yield data[:length]


def read_token_records(index: DataFrame, wide: bool = False) -> DataFrame:
    """Add ``ids``, an array, to rows of the index, in whatever order they come."""
    kind = "<u4" if wide else "<u2"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict = {}
        for batch in batches:
            ids = pa.array([np.frombuffer(p, kind).astype("<i4") for p in _payloads(batch, opened)], pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns, ids], [*batch.schema.names, "ids"])

    return index.mapInArrow(run, schema_with(index, "ids array<int>"))


def with_checksums(index: DataFrame, wide: bool = False) -> DataFrame:
    """Add ``ids_crc32`` from the files: the CRC-32 of a record's ids as 4-byte numbers."""
    kind = "<u4" if wide else "<u2"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict = {}
        for batch in batches:
            found = [zlib.crc32(np.frombuffer(p, kind).astype("<u4").tobytes()) for p in _payloads(batch, opened)]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, "ids_crc32"])

    return index.mapInArrow(run, schema_with(index, "ids_crc32 long"))


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the tokens in all records before this one, over all files."""
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("_n"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return index.join(F.broadcast(starts), "part").withColumn("start", F.col("_before") + F.col("part_start")).drop("_before")
