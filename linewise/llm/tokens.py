"""Token ids of documents as compressed files that are read in the order of doc_id.

1. Each text is encoded once and ends with an end id.
2. The ids are counted over the whole corpus and get a canonical Huffman code of
   limited length.
3. Files hold one stream per document with a checkpoint every few hundred ids, so
   any stretch can be decoded on its own.  ``codes`` beside them holds the
   code's lengths, which is all that a reader needs.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.buffers import row_slices, text_buffer
from linewise.llm.huffman import STRIDE, Code, code_lengths
from linewise.llm.pieces import PieceEncoder
from linewise.llm.storage import saved
from linewise.session import state_root

#: Longest code in bits; the decoding table has 2**MAX_BITS entries.
MAX_BITS = 16
#: Bytes of token ids in one file, about.
FILE_BYTES = 256 << 20

FILE_COLUMNS = "part int, doc_id long, n_tokens long, payload binary, checkpoints binary"


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian, 4 bytes each) of every text, with ``end_id`` after its last id.

    A null text is empty and has the end id alone.  The string of a special
    token in a text gets that token's id, as the tokenizer does it.  The file must hold a byte-level tokenizer whose words may
    begin with a space but not end with one, and must be readable by every executor.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _tokenized(batches, tokenizer_file, end_id), "doc_id long, n_tokens long, ids binary")


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Write the rows of ``tokenize`` to ``path`` in ascending doc_id order, null first."""
    counts = tokens.mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    total[counts["id"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)  # one row per id of the vocabulary
    lengths = code_lengths(total, max(MAX_BITS, int(np.count_nonzero(total)).bit_length()))
    spark = tokens.sparkSession
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")

    ids = int(total.sum())
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * ids // FILE_BYTES)
    steps = [k / partitions for k in range(1, partitions)]
    edges = tokens.agg(F.percentile_approx("doc_id", steps, 50 * partitions)).first()[0] if steps else []
    edges = np.array(edges or [], dtype=np.int64)
    tokens.mapInArrow(lambda batches: _compressed(batches, lengths, edges), FILE_COLUMNS).repartitionById(
        partitions, F.col("part")).sortWithinPartitions("part", "doc_id", "n_tokens").write.option(
        "compression", "uncompressed").parquet(f"{path}/streams")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """part, doc_id, n_tokens and ids (little-endian, 4 bytes each) from files of ``write_tokens``."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first()[0], dtype=np.uint8)
    return spark.read.schema(FILE_COLUMNS).parquet(f"{path}/streams").mapInArrow(
        lambda batches: _decompressed(batches, lengths), "part int, doc_id long, n_tokens long, ids binary")


def token_positions(documents: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids before each document, to (part, doc_id, n_tokens, ...)."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = documents.groupBy("part").agg(F.sum("n_tokens").alias("ids_here")).select(
        "part", F.coalesce(F.sum("ids_here").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    return documents.join(offsets, "part").withColumn(
        "start", F.col("offset") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).drop("offset")


def encoded_corpus(docs: DataFrame, tokenizer_file: str | None = None, path: str | None = None) -> DataFrame:
    """Write ``docs`` (doc_id, text) as compressed token files and describe what is read back from them.

    One row per input row: doc_id, start (ids of all documents before it),
    n_tokens (with the end id) and ids_crc32 (of the ids as little-endian unsigned
    32-bit integers).  Rows that repeat a doc_id follow each other; a row without
    doc_id comes first.  ``tokenizer_file`` defaults to byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names; ``path`` defaults to a new folder below
    ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = path or f"{state_root(spark, 'token-files')}/{uuid.uuid4().hex}"
    write_tokens(saved(tokenize(docs, file)), path)
    read = read_tokens(spark, path).mapInArrow(_checked, "part int, doc_id long, n_tokens long, ids_crc32 long")
    return token_positions(saved(read)).select("doc_id", "start", "n_tokens", "ids_crc32")


def _tokenized(batches: Iterator[pa.RecordBatch], file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = PieceEncoder(file)  # of this task only, as workers are kept for other work
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for low, high in row_slices(offsets):
            ids, at = encoder.encode(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(low, high - low), pa.array(np.diff(at)), _binaries(ids.tobytes(), at * 4)],
                names=["doc_id", "n_tokens", "ids"])


def _binaries(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _id_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(column)
    return data[offsets[0]:offsets[-1]].view("<u4"), (offsets - offsets[0]) // 4


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        seen = np.bincount(_id_array(batch.column("ids"))[0], minlength=len(total))
        seen[:len(total)] += total
        total = seen
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def _compressed(batches: Iterator[pa.RecordBatch], lengths: np.ndarray, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    code = Code(lengths)
    for batch in batches:
        _, offsets = text_buffer(batch.column("ids"))
        for low, high in row_slices(offsets):
            part = batch.slice(low, high - low)
            ids, at = _id_array(part.column("ids"))
            data, begins, within = code.encode(ids, at)
            marks = [within[a:b:STRIDE].astype("<i8").tobytes() for a, b in zip(at[:-1], at[1:])]
            doc = part.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            payload = _binaries(data.tobytes(), begins)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.searchsorted(edges, doc, side="left").astype(np.int32)), part.column("doc_id"),
                part.column("n_tokens"), payload, pa.array(marks, pa.binary())],
                names=["part", "doc_id", "n_tokens", "payload", "checkpoints"])


def _decompressed(batches: Iterator[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    code = Code(lengths)
    for batch in batches:
        _, offsets = text_buffer(batch.column("payload"))
        for low, high in row_slices(offsets):
            part = batch.slice(low, high - low)
            data, begins = text_buffer(part.column("payload"))
            marks, marks_at = text_buffer(part.column("checkpoints"))
            count = part.column("n_tokens").to_numpy()
            stretches = np.diff(marks_at) // 8
            bit = marks[marks_at[0]:marks_at[-1]].view("<i8") + np.repeat((begins[:-1] - begins[0]) * 8, stretches)
            size = np.full(len(bit), STRIDE, dtype=np.int64)
            size[np.cumsum(stretches) - 1] = count - (stretches - 1) * STRIDE
            ids = code.decode(data[begins[0]:begins[-1]], bit, size).astype("<u4")
            at = np.concatenate([[0], np.cumsum(count)]) * 4
            column = _binaries(ids.tobytes(), at)
            yield pa.RecordBatch.from_arrays([*map(part.column, ("part", "doc_id", "n_tokens")), column],
                                             names=["part", "doc_id", "n_tokens", "ids"])


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(x.as_buffer()) for x in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*map(batch.column, ("part", "doc_id", "n_tokens")), pa.array(sums, pa.int64())],
                                         names=["part", "doc_id", "n_tokens", "ids_crc32"])
