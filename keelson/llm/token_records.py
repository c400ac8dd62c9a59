"""Token ids as framed binary records on any file system, with an offset index.

A record file is a sequence of frames::

    length   u64   bytes of the payload
    check    u32   masked CRC-32 of the eight length bytes
    payload        id width (u8: 2 or 4, plus 128 for a null doc_id), doc_id (i64), ids
    check    u32   masked CRC-32 of the payload
    end      u8    a line feed

All numbers are little-endian.  The line feed lets Spark's text writer lay the
frames down, so the files are committed like any other Spark output: they go
to every store that Spark writes to, and a task that is lost or runs twice
leaves no partial file.  The index is a Parquet table with the place of every
record; through it records can be read in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelson.llm.byte_bpe import encoded_texts
from keelson.llm.texts import WordTable
from keelson.session import run_dir

HEAD = struct.Struct("<QI")
OPENING = struct.Struct("<Bq")
CHECK = struct.Struct("<I")
FILE_BYTES = 16 << 20
WORDS_AT_ONCE = 4096
INDEX = ("file string, part long, record long, doc_id long, offset long, length long, "
         "start_in_file long, n_tokens long, ids_crc32 long")


def masked(data: bytes) -> int:
    """A CRC-32, rotated and shifted so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    payload = OPENING.pack(width | 128 * (doc_id is None), doc_id or 0) + ids.astype(f"<u{width}").tobytes()
    size = struct.pack("<Q", len(payload))
    return size + CHECK.pack(masked(size)) + payload + CHECK.pack(masked(payload))


def read_frame(content: memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """The doc_id and ids of the frame at ``offset``, and where the next one starts."""
    size, check = HEAD.unpack_from(content, offset)
    if masked(content[offset:offset + 8]) != check:
        raise ValueError(f"damaged record length at byte {offset}")
    start = offset + HEAD.size
    payload = content[start:start + size]
    if len(payload) != size or masked(payload) != CHECK.unpack_from(content, start + size)[0]:
        raise ValueError(f"damaged record at byte {offset}")
    kind, doc_id = OPENING.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{kind & 127}", offset=OPENING.size)
    return (None if kind & 128 else doc_id), ids, start + size + CHECK.size + 1


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.model._resize_cache(0)
    return tokenizer


@lru_cache(maxsize=1)
def _word_table(definition: str) -> WordTable:
    """The words that this Python process has encoded so far; its later tasks go on with them."""
    tokenizer = _tokenizer(definition)

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for low in range(0, len(words), WORDS_AT_ONCE) for x in tokenizer.encode_batch_fast(
            [word.decode() for word in words[low:low + WORDS_AT_ONCE]], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum())), lengths

    return WordTable(encode)


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                  file_bytes: int = FILE_BYTES) -> None:
    """Encode every text and write the records to ``folder`` in ascending doc_id order.

    The tokenizer must be a byte-level one with the usual split pattern: words
    go through it one by one, and each Python process keeps the results.  ``end_id`` closes every
    document; a null or empty text is that id alone.  Strings of special
    tokens inside texts are ordinary text.  A null doc_id sorts first.
    Files hold about ``file_bytes`` of text each; a reader holds a whole file
    in memory, several times over on its way from Spark to Python.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    width = 2 if max(_tokenizer(definition.value).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, texts in encoded_texts(batches, _word_table(definition.value)):
            records = [frame(doc_id, np.append(ids[low:high], end_id), width)
                       for doc_id, low, high in zip(part.column("doc_id").to_pylist(), texts[:-1], texts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, -(-size // file_bytes))
    (docs.select("doc_id", "text")
     .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "record binary")
     .select(F.col("record").cast("string"))
     .write.option("compression", "none").text(folder))


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in ``folder``, with its place; every checksum is verified."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"file": pa.string()}
        for batch in batches:
            for path, part, content in zip(*(batch.column(name) for name in ("path", "part", "content"))):
                rows, content, offset, start = [], memoryview(content.as_buffer()), 0, 0
                while offset < len(content):
                    doc_id, ids, after = read_frame(content, offset)
                    rows.append((path.as_py(), part.as_py(), len(rows), doc_id, offset, after - offset, start,
                                 len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    offset, start = after, start + len(ids)
                names = [field.split()[0] for field in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, types.get(name, pa.int64()))
                     for name, column in zip(names, zip(*rows) if rows else [[]] * len(names))], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", F.regexp_extract("path", r"part-(\d+)-[^/]*$", 1).cast("long").alias("part"),
                        "content").mapInArrow(run, INDEX)


def read_shuffled(spark: SparkSession, folder: str, index: DataFrame, seed: int) -> DataFrame:
    """``place``, ``doc_id`` and ``ids`` of every indexed record, sorted by a random ``place``.

    Each file is opened once and cut at the offsets that the index holds for it.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, records in zip(batch.column("content"), batch.column("records")):
                content, records = memoryview(content.as_buffer()), records.as_py()
                found = [read_frame(content, record["offset"])[:2] for record in records]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([record["place"] for record in records], pa.int64()),
                     pa.array([doc_id for doc_id, _ in found], pa.int64()),
                     pa.array([ids.astype(np.int32) for _, ids in found], pa.list_(pa.int32()))],
                    ["place", "doc_id", "ids"])

    wanted = index.groupBy(F.col("file").alias("path")).agg(
        F.collect_list(F.struct(F.xxhash64("file", "record", F.lit(seed)).alias("place"), "offset")).alias("records"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return (files.join(wanted, "path").select("content", "records")
            .mapInArrow(run, "place long, doc_id long, ids array<int>").orderBy("place"))


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``: how many ids lie before each record in the whole set."""
    ends = index.groupBy("part").agg(F.sum("n_tokens").alias("ids_in_file"))
    before = ends.select("part", (F.sum("ids_in_file").over(Window.orderBy("part"))
                                  - F.col("ids_in_file")).alias("ids_before"))
    return index.join(before, "part").withColumn("start", F.col("ids_before") + F.col("start_in_file"))


def document_token_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document as a token record, then describe the records from the files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_dir(spark, "token-records")
    write_records(spark.read.parquet(f"{tables_dir}/documents.parquet"), f"{folder}/records", tokenizer, end_id=2)
    index_records(spark, f"{folder}/records").write.parquet(f"{folder}/index")
    return with_starts(spark.read.parquet(f"{folder}/index")).select("doc_id", "start", "n_tokens", "ids_crc32")
