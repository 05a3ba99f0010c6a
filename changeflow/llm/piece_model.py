"""SentencePiece models run by the tokenizers library.

The model file is read as the protocol buffer it is.  Its normaliser, white-space marker,
scores or merge order, and byte fallback are rebuilt as a tokenizer, whose ids are held
against those of the SentencePiece library itself.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from changeflow.llm import encoding, frames, words

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at:at + size]
            at += size


class Pieces(NamedTuple):
    pieces: list[tuple[str, float, int]]  # text, score, type
    kind: int
    charsmap: bytes
    prefix: bool        # a marker stands before the first word
    squeeze: bool       # runs of spaces become one


def read_model(path: str) -> Pieces:
    with open(path, "rb") as file:
        top = list(fields(file.read()))
    pieces = []
    for number, value in top:
        if number == 1:
            piece = dict(fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0], piece.get(3, NORMAL)))
    trainer = dict(fields(dict(top).get(2, b"")))
    normalizer = dict(fields(dict(top).get(3, b"")))
    return Pieces(pieces, trainer.get(3, UNIGRAM), normalizer.get(2, b""), bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))


def merges(vocabulary: dict[str, int], scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, best score first."""
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in vocabulary and right in vocabulary:
                found.append((-score, vocabulary[left], vocabulary[right], left, right))
    return [pair[3:] for pair in sorted(found)]


def build(model: Pieces) -> Tokenizer:
    """A tokenizer with the model's pieces, whose text is already normalised and marked."""
    vocabulary = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    fallback = any(kind == BYTE for _, _, kind in model.pieces)
    if model.kind == BPE:
        scores = {piece: score for piece, score, kind in model.pieces if kind in (NORMAL, USER)}
        tokenizer = Tokenizer(models.BPE(vocabulary, merges(vocabulary, scores), unk_token=model.pieces[unknown][0],
                                         fuse_unk=True, byte_fallback=fallback))
    else:
        tokenizer = Tokenizer(models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, fallback))
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if model.prefix else [])])
    return tokenizer


def normaliser(model: Pieces) -> normalizers.Normalizer:
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    return normalizers.Sequence([*steps, *([normalizers.Prepend(MARK)] if model.prefix else []), normalizers.Replace(" ", MARK)])


class PieceEncoder(encoding.Encoder):
    """Encodes as the SentencePiece library does; each distinct word is encoded once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        model = read_model(path)
        self.tokenizer, self.normaliser = build(model), normaliser(model)
        self.names = [piece for piece, _, _ in model.pieces]
        # Where no piece holds a marker after other characters, words never join.
        self.apart = not any(MARK in piece.lstrip(MARK) for piece in self.names)
        self.original = sentencepiece.SentencePieceProcessor(model_file=path)
        self.forget()

    def forget(self) -> None:
        super().forget()
        self.lossy: set[str] = set()    # pieces that decoding does not give back

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Encode distinct pieces, and verify each by decoding it.  They are normalised and cut
        already, so they go straight to the model."""
        tokenize = self.tokenizer.model.tokenize
        ids = [[token.id for token in tokenize(piece)] for piece in pieces]
        # Most are the names of their ids in a row; the others are decoded in full.
        unsure = [i for i, found in enumerate(ids) if "".join(map(self.names.__getitem__, found)) != pieces[i]]
        decoded = self.tokenizer.decode_batch([ids[i] for i in unsure], skip_special_tokens=False)
        self.lossy.update(pieces[i] for i, text in zip(unsure, decoded) if text != pieces[i].removeprefix(MARK).replace(MARK, " "))
        return ids

    def marked(self, texts: pa.Array) -> list[str]:
        return [self.normaliser.normalize_str(t) if t else "" for t in texts.to_pylist()]

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words of marked texts, each from its marker on."""
        data, offsets = words.text_bytes(texts)
        starts = np.zeros(len(data), bool)
        if self.apart and len(data) > 5:
            first, second, third = MARK.encode()
            marks = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            starts[3:-2] = marks[3:] & ~marks[:-3]
        return encoding.joined(data, offsets, starts)

    def verified(self, texts: pa.Array) -> tuple[list[memoryview], list[bool], list[bool]]:
        """Ids of each text, whether the library gives the same for the text as it is, and
        whether decoding them gives the text back.  Words never join, so a text comes back if
        all its pieces do."""
        marked, plain = self.marked(texts), [t or "" for t in texts.to_pylist()]
        held = pa.array(marked, pa.string())
        ids = encoding.per_text(*self.encode(held))
        equal = [a == array("I", b).tobytes() for a, b in zip(ids, self.original.encode(plain, num_threads=1))]
        whole = [m == (MARK + t.replace(" ", MARK) if t else "") for m, t in zip(marked, plain)]
        if self.lossy:
            pieces, before = self.pieces(held)
            lost = np.append(0, np.cumsum(pc.is_in(pieces, pa.array(self.lossy, pa.string())).to_numpy(zero_copy_only=False)))[before]
            whole = [w and not n for w, n in zip(whole, np.diff(lost))]
        return ids, equal, whole


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Append ``ids``, the token ids of each text, and ``parity``: whether the SentencePiece
    library gives the same.  NULL and empty texts have no ids."""

    def run(texts: pa.Array) -> list:
        ids, parity, _ = encoder(path).verified(texts)
        return [pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())), pa.array(parity)]

    return frames.annotate(docs, "text", "ids array<int>, parity boolean", run, keep)


def decode(rows: DataFrame, path: str) -> DataFrame:
    """Append ``decoded``, the text of each row's ``ids``."""
    schema = StructType([*rows.schema]).add("decoded", StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoder(path).tokenizer.decode_batch(
                [ids or [] for ids in batch.column("ids").to_pylist()], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: its tokens, whether they equal those of the
    SentencePiece library, and whether decoding gives the text back."""
    path = encoding.tokenizer_file("piece_bpe_32k.model")

    def run(texts: pa.Array) -> list:
        ids, parity, whole = encoder(path).verified(texts)
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(zlib.crc32, ids), pa.int64()),
                pa.array(parity), pa.array(whole)]

    return frames.annotate(frames.table(spark, folder, "documents"), "text",
                           "n_tokens bigint, ids_crc32 bigint, parity boolean, round_trip boolean", run, ["doc_id"])
