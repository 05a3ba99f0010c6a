"""Packing documents into as few training sequences as possible.

Only lengths matter to a packing, and there are at most ``capacity`` of them.  The
sequences are therefore planned from the count of pieces per length, which stays small
whatever the corpus holds, and the pieces then take their places in parallel.

The plan first fixes sets of lengths that no other filling of a sequence can beat
(dominance in the sense of Martello and Toth), then places the rest best fit first.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from changeflow.llm import encoding, frames

CAPACITY = 2048
PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def fix_dominating(counts: dict[int, int], capacity: int) -> tuple[list, dict[int, int]]:
    """Sequences that some best packing contains, as (lengths, how many), and what is left.

    In order of falling length: an item that nothing fits beside stays alone; two items that
    fill a sequence go together; where no two further items fit beside an item, it takes
    the longest one that does."""
    left, fixed = Counter({k: n for k, n in counts.items() if n}), []
    ascending = sorted(left)
    low = 0  # index of the shortest length still present

    def fix(lengths: tuple, times: int) -> None:
        fixed.append((lengths, times))
        for length in lengths:
            left[length] -= times

    for length in reversed(ascending):
        while left[length]:
            while low < len(ascending) and not left[ascending[low]]:
                low += 1
            left[length] -= 1  # look at the others
            shortest = next((x for x in ascending[low:] if left[x]), None)
            room = capacity - length
            second = None
            if shortest is not None:
                second = shortest if left[shortest] > 1 else next(
                    (x for x in ascending[low:] if left[x] and x > shortest), None)
            left[length] += 1
            if shortest is None or shortest > room:
                fix((length,), left[length] if shortest != length else 1)
                continue
            exact = left[room] - (room == length) > 0
            if exact:
                partner = room
            elif second is None or shortest + second > room:
                partner = next(x for x in reversed(ascending) if x <= room and left[x] - (x == length) > 0)
            else:
                break
            fix((length, partner), left[length] // 2 if partner == length else min(left[length], left[partner]))
    return fixed, {k: n for k, n in left.items() if n}


def best_fit(counts: dict[int, int], capacity: int) -> list:
    """Best fit in order of falling length, for all items of a length at once."""
    open_by_room: dict[int, list] = {}

    def add(pattern: tuple, room: int, times: int) -> None:
        if times:
            open_by_room.setdefault(room, []).append((pattern, times))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        for room in sorted(r for r in open_by_room if r >= length):
            fits, waiting = room // length, open_by_room.pop(room)
            while waiting and n:
                pattern, times = waiting.pop()
                full = min(times, n // fits)
                add(pattern + (length,) * fits, room - fits * length, full)
                n, times = n - full * fits, times - full
                if times and n:
                    add(pattern + (length,) * n, room - n * length, 1)
                    n, times = 0, times - 1
                add(pattern, room, times)
            if waiting:
                open_by_room.setdefault(room, []).extend(waiting)
            if not n:
                break
        fits = capacity // length
        add((length,) * fits, capacity - fits * length, n // fits)
        add((length,) * (n % fits), capacity - n % fits * length, 1 if n % fits else 0)
    return [x for waiting in open_by_room.values() for x in waiting]


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, sequences, first
    sequence, offset) sorted by length and rank.  The pieces of a length, numbered from 0,
    fill the sequences of one row after another; a row stands for one place in each of
    its sequences, or for several successive ones."""
    fixed, left = fix_dominating(counts, capacity)
    ranks, rows, sequence = Counter(), [], 0
    for lengths, times in fixed + best_fit(left, capacity):
        offset = 0
        for length, copies in Counter(lengths).items():
            rows.append((length, ranks[length], times, sequence, offset))
            ranks[length] += copies * times
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place(table: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with the given lengths and ranks."""
    shift = np.int64(1 << 48)
    row = np.searchsorted(table[:, 0] * shift + table[:, 1], lengths * shift + ranks, side="right") - 1
    _, first, times, sequence, offset = table[row].T
    copy, at = np.divmod(ranks - first, times)
    return sequence + at, offset + copy * lengths


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
               doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every text, append ``end_id``, and cut what is longer than ``capacity``.

    All pieces of a document but the first then have exactly ``capacity`` tokens.  A NULL
    text counts as empty.  ``with_ids`` adds each piece's ids as little-endian 32-bit integers."""
    schema = f"doc_id bigint, {PIECES}" + ", ids binary" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding.encoder(tokenizer, spaced=True)
        for part in frames.slices(batches, "text", encoding.SLICE_BYTES):
            rows = []
            for key, ids in zip(part.column("doc_id").to_pylist(), encoding.per_text(*encoder.ended(part.column("text"), end_id))):
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    held = ids[4 * a:4 * b]
                    rows.append((key, piece, a, b - a, zlib.crc32(held), held.tobytes() if with_ids else None))
            columns = list(zip(*rows))[:5 + with_ids]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece (doc_id, piece, length, ...) a sequence and an offset in it.

    Pieces of one length are numbered in groups by a hash of their document, so a length
    that most pieces share is numbered by many tasks."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = plan(counts, capacity)
    groups = 256 + sum(counts.values()) // 1_000_000
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = pieces.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(within) - 1).join(bases, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("base")).drop("part", "base"))
    names = [c for c in pieces.columns if c != "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = place(table, *(batch.column(c).to_numpy() for c in ("length", "rank")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "part")
    return ranked.mapInArrow(run, f"{kept}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Encode documents with the byte-level tokenizer and pack them, each ended by id 0."""
    pieces = cut_pieces(docs, encoding.tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pack(frames.stored(pieces, "pieces"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(frames.table(spark, folder, "documents"))
