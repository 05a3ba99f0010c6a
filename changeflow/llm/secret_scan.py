"""Secrets in texts: fixed patterns, and a field that learns what secrets look like.

The patterns find passwords given to a name, access keys and long hexadecimal strings.
What they find in a bounded sample of documents teaches a linear-chain conditional random
field the shape of secret tokens, the words around them and the kind of text they stand
in.  The field then also tags secrets that no pattern knows.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from changeflow.llm import crf, frames, words

#: Documents that the field is fitted on, about.
TRAINING_ROWS = 20_000
#: (kind, pattern, measured group, least length).  ASCII letters of a name match in either case.
PATTERNS = (
    ("assign", re.compile(rb"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 2, 6),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(rb"[0-9a-f]+"), 0, 24),
)
NAMES = re.compile(rb"(?i)passw|secret|token|api_?key|AKIA")
HEX = words.byte_set(b"0123456789abcdef")
#: Kind of each byte: white space, digit, small letter, capital, part of another letter, mark.
SPACE, DIGIT, SMALL, CAPITAL, OTHER, MARK = range(6)
KINDS = np.array([SPACE if chr(b) in " \t\n\r\f\v" else OTHER if b > 127 else DIGIT if chr(b).isdigit() else
                  SMALL if chr(b).islower() else CAPITAL if chr(b).isupper() else MARK for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Tokens on each side of a chosen one that the field is fitted on, and the share of documents
#: (one in so many) that show it what is no secret.
AROUND, PLAIN = 6, 8
OUTSIDE, BEGIN, INSIDE = range(3)
#: So many features, the first ones, have values below 256.
SHAPES = 8


def base_spans(text: bytes) -> list[tuple[int, int, str, int]]:
    """(start, kind's place, kind, end) of the fixed patterns' matches, in bytes.  Matches
    that are too short are dropped, along with what they covered."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


class Tokens(NamedTuple):
    """Words, numbers and single marks of several texts."""
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray     # number of the text
    joined: np.ndarray    # no white space before it
    features: np.ndarray  # tokens x features, each a number of its own


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """All tokens with their shape, the tokens around them and how many marks the text has."""
    kinds = KINDS[data]
    group = np.where((kinds >= DIGIT) & (kinds <= CAPITAL), DIGIT, kinds)
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = (group[1:] != group[:-1]) | (group[1:] == MARK)
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    solid = group[starts] != SPACE
    starts, ends = starts[solid], ends[solid]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = (starts[1:] == ends[:-1]) & (owner[1:] == owner[:-1])
    length = ends - starts

    def count(flags):
        total = np.append(0, np.cumsum(flags, dtype=np.int32))
        return total[ends] - total[starts]

    digits, small, capital = (count(kinds == kind) for kind in (DIGIT, SMALL, CAPITAL))
    turns = count(np.append(True, kinds[1:] != kinds[:-1]))
    marks = np.append(0, np.cumsum(np.isin(data, list(b"={;:")), dtype=np.int64))[offsets]
    dense = np.minimum(9, 100 * np.diff(marks) // np.maximum(1, np.diff(offsets)))
    # The first 16 bytes of a token in small letters, as one number.
    places = starts[:, None] + np.arange(16)
    head = np.where(places < ends[:, None], LOWER[data[np.minimum(places, len(data) - 1)]], 0).astype(np.uint8).view(np.uint64)
    name = (head[:, 0] * np.uint64(0x9E3779B97F4A7C15)) ^ (head[:, 1] * np.uint64(0xC2B2AE3D27D4EB4F))
    name = ((name ^ (name >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(8)).astype(np.int64)
    columns = [(digits > 0) + 2 * (small > 0) + 4 * (capital > 0) + 8 * (group[starts] == MARK), np.minimum(length, 64) // 4,
               8 * digits // length, 8 * turns // length, count(HEX[data]) == length, dense[owner], joined,
               np.where(group[starts] == MARK, data[starts], 0)]
    for step in (-3, -2, -1, 1):
        near = np.zeros(len(name), np.int64)
        here, there = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        near[here] = np.where(owner[here] == owner[there], name[there], 0)
        columns.append(near)
    features = np.stack([np.asarray(column, np.int64) | number << 56 for number, column in enumerate(columns)], 1)
    return Tokens(starts, ends, owner, joined, features)


def _telling(data: np.ndarray, offsets: np.ndarray, raw: bytes) -> np.ndarray:
    """Numbers of the texts where a pattern can match: they have its name or a long hexadecimal run."""
    starts, ends, _ = words.spans(data, offsets, ~HEX)
    at = [*(m.start() for m in NAMES.finditer(raw)), *starts[ends - starts >= 24].tolist()]
    return np.unique(np.searchsorted(offsets, np.array(at, np.int64), side="right") - 1)


class Model(NamedTuple):
    features: np.ndarray  # sorted numbers of the known ones
    field: crf.Field


def tag(found: Tokens, model: Model) -> list[tuple[int, int, int]]:
    """(text, start, end) of the secrets the field finds: a begin token and the inside tokens
    joined to it.

    Every token can begin one.  The labels of a stretch without white space are only worked
    out if some secret in it could score higher than none."""
    if not len(model.features) or not len(found.starts):
        return []
    scores = np.tile(model.field.bias, (len(found.starts), 1))

    def weights(names: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(model.features, names), len(model.features) - 1)
        return np.where((model.features[at] == names)[:, None], model.field.weights[at], 0)

    for number, column in enumerate(found.features.T):
        if number < SHAPES:
            scores += weights(number << 56 | np.arange(256))[column & 255]
        else:
            scores += weights(column)
    scores[~found.joined, INSIDE] = -1e6
    moves = model.field.transitions.copy()
    moves[OUTSIDE, INSIDE] = -1e6
    enter = (moves[:, BEGIN] - moves[:, OUTSIDE]).max()
    stay = moves[BEGIN:, INSIDE].max() - moves[OUTSIDE, OUTSIDE]
    leave = max(0, (moves[BEGIN:, :INSIDE] - moves[OUTSIDE, :INSIDE]).max())
    first = np.flatnonzero(~found.joined)
    begin = np.maximum.reduceat(scores[:, BEGIN] - scores[:, OUTSIDE], first)
    inside = np.add.reduceat(np.maximum(0, scores[:, INSIDE] - scores[:, OUTSIDE] + stay), first)
    possible = np.flatnonzero(begin + inside + enter + leave > 0)
    last = np.append(first[1:], len(found.starts))
    out: list[list[int]] = []
    for run in np.split(possible, np.flatnonzero(np.diff(possible) > 1) + 1) if len(possible) else ():
        low, high = first[run[0]], min(last[run[-1]] + 1, len(found.starts))  # with the outside token after it
        for text in np.unique(found.owner[low:high]).tolist():
            a, b = low + np.searchsorted(found.owner[low:high], [text, text + 1])
            for i, label in enumerate(crf.best_labels(scores[a:b], moves), a):
                if label == BEGIN:
                    out.append([text, int(found.starts[i]), int(found.ends[i])])
                elif label == INSIDE:
                    out[-1][2] = int(found.ends[i])
    return [tuple(x) for x in out]


def scan(texts: pa.Array, model: Model) -> list[list[dict]]:
    """All secrets of each text in code points, by start and then kind."""
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    data, offsets = words.text_bytes(texts)
    if not len(data):
        return out
    raw = data.tobytes()
    spans = {i: base_spans(raw[offsets[i]:offsets[i + 1]]) for i in _telling(data, offsets, raw).tolist()}
    known = {i: list(found) for i, found in spans.items()}
    for i, start, end in tag(tokens(data, offsets), model):
        start, end = int(start - offsets[i]), int(end - offsets[i])
        if not any(s <= start and end <= e for s, _, _, e in known.get(i, ())):
            spans.setdefault(i, []).append((start, len(PATTERNS), "tagged", end))
    for i, found in spans.items():
        text = raw[offsets[i]:offsets[i + 1]]
        for start, _, kind, end in sorted(found):
            first = len(text[:start].decode())
            out[i].append({"kind": kind, "start": first, "end": first + len(text[start:end].decode())})
    return out


SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def train(docs: DataFrame, text: str = "text", most: int = TRAINING_ROWS) -> Model:
    """Fit the field to what the patterns find in about ``most`` documents."""
    share = min(1.0, most / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches):
        for part in frames.slices(batches, text):
            found = lessons(part.column(text))
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.list_(pa.list_(pa.int64()))),
                                              pa.array([x for _, x in found], pa.list_(pa.int32()))], ["features", "labels"])

    return fit(sample.select(text).mapInArrow(run, "features array<array<bigint>>, labels array<int>").collect())


def fit(found: list[tuple[list[list[int]], list[int]]]) -> Model:
    """The field for stretches of tokens, each given by its features and labels."""
    if not any(any(labels) for _, labels in found):
        return Model(np.zeros(0, np.int64), crf.Field(np.zeros((0, 3)), np.zeros(3), np.zeros((3, 3))))
    seen = Counter(name for features, _ in found for token in features for name in token)
    names = sorted(name for name, n in seen.items() if n > 2)
    known = {name: i for i, name in enumerate(names)}
    sequences = [[[known[name] for name in token if name in known] for token in features] for features, _ in found]
    return Model(np.array(names, np.int64), crf.fit(sequences, [list(labels) for _, labels in found], len(known), 3, steps=60))


def lessons(texts: pa.Array) -> list[tuple[list[list[int]], list[int]]]:
    """Features and labels of the tokens around what the patterns find, and for some texts
    around a token anywhere and one that has digits or follows a colon or equals sign."""
    data, offsets = words.text_bytes(texts)
    if not len(data):
        return []
    found, raw = tokens(data, offsets), data.tobytes()
    labels = np.zeros(len(found.starts), np.int32)
    chosen = []
    for i in _telling(data, offsets, raw).tolist():
        begin, reached = int(offsets[i]), 0
        values = [(m.start(g), m.end(g)) for _, p, g, least in PATTERNS for m in p.finditer(raw[begin:offsets[i + 1]]) if len(m[g]) >= least]
        for start, end in sorted(values, key=lambda value: (value[0], -value[1])):
            a, b = np.searchsorted(found.starts, begin + start), np.searchsorted(found.ends, begin + end, side="right")
            if start >= reached and a < b:
                labels[a], labels[a + 1:b], reached = BEGIN, INSIDE, end
                chosen.append((a, b))
    bounds = np.searchsorted(found.owner, np.arange(len(offsets)))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        pick = zlib.crc32(raw[found.starts[a]:found.ends[b - 1]]) if a < b else 1
        if pick % PLAIN == 0:
            before = data[found.starts[np.maximum(np.arange(a, b) - 1, a)]]
            odd = (found.features[a:b, 0] & 1 > 0) | (before == ord(":")) | (before == ord("="))
            odd = a + np.flatnonzero(odd & (labels[a:b] == OUTSIDE))
            places = [a + pick // PLAIN % (b - a)]
            if len(odd):
                places.append(int(odd[pick // PLAIN % len(odd)]))
            chosen += [(i, i + 1) for i in places]
    stretches: list[list[int]] = []
    for a, b in sorted(chosen):
        owner = found.owner[a]
        low, high = max(a - AROUND, bounds[owner]), min(b + AROUND, bounds[owner + 1])
        if stretches and low < stretches[-1][1]:
            stretches[-1][1] = max(high, stretches[-1][1])
        else:
            stretches.append([low, high])
    return [(found.features[low:high].tolist(), labels[low:high].tolist()) for low, high in stretches]


def find(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``secrets``: kind, start and end of each.  NULL and empty texts have none."""
    return frames.annotate(docs, text, "secrets array<struct<kind: string, start: bigint, end: bigint>>",
                           functools.partial(_found, model), keep)


def _found(model: Model, texts: pa.Array) -> list:
    return [pa.array(scan(texts, model), SPAN)]


def _masked(model: Model, texts: pa.Array) -> list:
    out = texts.to_pylist()
    for i, spans in enumerate(scan(texts, model)):
        whole: list[dict] = []  # overlapping secrets are masked as one
        for span in spans:
            if whole and span["start"] < whole[-1]["end"]:
                whole[-1]["end"] = max(whole[-1]["end"], span["end"])
            else:
                whole.append(span)
        for span in reversed(whole):
            out[i] = f"{out[i][:span['start']]}[{span['kind']}]{out[i][span['end']:]}"
    return [pa.array(out, pa.string())]


def mask(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace every secret in the text column by its kind in brackets."""
    return frames.annotate(docs, text, f"`{text}` string", functools.partial(_masked, model)).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets of every document, with a digest of those the patterns find."""
    docs = frames.table(spark, folder, "documents")
    found = find(docs, train(docs), keep=["doc_id"])
    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", *(_count(kind) for kind, *_ in PATTERNS),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def _count(kind: str):
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _listed(spans):
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
