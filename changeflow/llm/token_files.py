"""Token ids as bit-packed files.

A token table is a Parquet folder.  Each row is one chunk of successive documents: their
ids and lengths, and all their token ids packed with the fewest bits that the vocabulary
needs, most significant bit first.  Every ``BLOCK`` ids begin at a whole byte, listed in
``block_offsets``, so any range of ids can be unpacked without what stands before it.
Shards, and chunks within a shard, follow the order of document ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from changeflow.llm import encoding, frames

BLOCK = 4096
TOKEN_ROW = ("shard bigint, first_token bigint, n_tokens bigint, width int, doc_ids array<bigint>, "
             "lengths array<bigint>, block_offsets array<bigint>, payload binary")


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack unsigned ids of at most ``width`` bits."""
    if width == 16:
        return ids.astype(">u2").tobytes()
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    return np.packbits(bits).tobytes()


def unpack(payload: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a packed payload."""
    first = start // BLOCK * BLOCK
    raw = np.frombuffer(payload, np.uint8)[first * width // 8:(stop * width + 7) // 8]
    if width == 16:
        return raw.view(">u2")[start - first:].astype("<u4")
    bits = np.unpackbits(raw)[:(stop - first) * width].reshape(-1, width)[start - first:]
    whole = np.zeros((stop - start, 32), np.uint8)
    whole[:, 32 - width:] = bits
    return np.packbits(whole, axis=1).view(">u4").ravel().astype("<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each and write a token table in id order.

    A NULL text counts as empty and holds only the end id.  Repeated ids keep one entry
    per row; NULL ids come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding.encoder(tokenizer, spaced=False)
        width = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        shard, before = TaskContext.get().partitionId(), 0
        for part in frames.slices(batches, "text", encoding.SLICE_BYTES):
            ids, ends = encoder.ended(part.column("text"), end_id)
            yield pa.RecordBatch.from_pydict({
                "shard": [shard], "first_token": [before], "n_tokens": [len(ids)],
                "width": pa.array([width], pa.int32()), "doc_ids": [part.column("doc_id").to_pylist()],
                "lengths": [np.diff(ends).tolist()],
                "block_offsets": [list(range(0, (len(ids) * width + 7) // 8, BLOCK * width // 8))],
                "payload": [pack(ids, width)]}, schema=ARROW_ROW)
            before += len(ids)

    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, TOKEN_ROW).write.parquet(path))


ARROW_ROW = pa.schema([
    ("shard", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("block_offsets", pa.list_(pa.int64())), ("payload", pa.binary())])


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token table: doc_id, start (tokens of all documents before it),
    n_tokens, ids_crc32 (of the ids as little-endian 32-bit integers) and, if wanted, ids."""
    chunks = spark.read.parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    # One row per written file: small however large the table is.
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("held").over(order), F.lit(0)).alias("shard_start"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"], row["width"], 0, row["n_tokens"])
                ends = np.cumsum(row["lengths"])
                starts, raw = ends - row["lengths"], memoryview(ids.tobytes())
                columns = [pa.array(row["doc_ids"], pa.int64()),
                           pa.array(starts + row["shard_start"] + row["first_token"]), pa.array(row["lengths"], pa.int64()),
                           pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    offsets = pa.array(np.append(0, ends).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int64))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return chunks.drop("block_offsets").join(shards, "shard").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token table of all documents and report each from the files."""
    docs = frames.table(spark, folder, "documents")
    path = f"{frames.session.checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, path, encoding.tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_tokens(spark, path, with_ids=False)
