"""Toxic passages and documents, found by a conditional random field.

Only whole documents carry labels.  Words and word beginnings that many toxic and hardly
any clean documents hold mark the toxic tokens of the toxic documents; a linear-chain field
learns to tag them.  Its marginals, summed over a text, give the document's score, and
tokens likelier toxic than not are the offending passages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from changeflow.llm import crf, frames, words

#: Labelled documents that a model is fitted on, about.
TRAINING_ROWS = 6000
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
WINDOW = 16


class Lexicon:
    """Feature hashes, found among many by a bitmap of their first bits."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(np.uint64))
        self.gate = np.zeros(1 << 20, bool)
        self.gate[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of known features, and which they are."""
        at = np.flatnonzero(self.gate[hashes >> np.uint64(44)])
        if not len(at):
            return at, at
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        known = self.keys[place] == hashes[at]
        return at[known], place[known]


class Tokens:
    """Alphanumeric tokens of a slice of texts, in either case alike."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = words.text_bytes(texts)
        self.starts, self.ends, self.before = words.spans(self.data, self.offsets, words.NOT_ALPHANUMERIC)
        self.hashes = words.Hashes(self.data, words.FOLDED_CODES)

    def whole(self) -> np.ndarray:
        return self.hashes.of(self.starts, self.ends)

    def features(self):
        """(tokens, feature hashes) for the whole words and for each length of beginnings."""
        yield np.arange(len(self.starts)), self.whole()
        for length in BEGINNINGS:
            long = np.flatnonzero(self.ends - self.starts >= length)
            starts = self.starts[long]
            yield long, self.hashes.of(starts, starts + length) ^ words.THIRD

    def known(self, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, features) of the lexicon's features, by token."""
        found = [(tokens[at], which) for tokens, hashes in self.features() for at, which in [lexicon.find(hashes)]]
        tokens, which = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(tokens, kind="stable")
        return tokens[order], which[order]


def _parts(texts: pa.Array) -> list[pa.Array]:
    """Slices of bounded size, so that fitting needs little memory."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return [part.column("text") for part in frames.slices([batch], "text")]


class Model(NamedTuple):
    lexicon: np.ndarray
    field: crf.Field
    slope: float
    level: float


def _spread(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """In how many texts each feature of the lexicon occurs."""
    size = len(lexicon.keys)
    total = np.zeros(size, np.int64)
    for tokens in map(Tokens, _parts(texts)):
        at, which = tokens.known(lexicon)
        text = np.searchsorted(tokens.before, at, side="right") - 1
        total += np.bincount(np.unique(text * np.int64(size) + which) % size, minlength=size)
    return total


def _distinct(texts: pa.Array) -> np.ndarray:
    """One text of each group of copies: copies mostly share their smallest three-word hash."""
    seen, kept, i = set(), [], 0
    for tokens in map(Tokens, _parts(texts)):
        hashes = tokens.whole()
        for a, b in zip(tokens.before, tokens.before[1:]):
            least = int(words.triples(hashes[a:b]).min()) if b - a > 2 else -i - 1
            if least not in seen:
                seen.add(least)
                kept.append(i)
            i += 1
    return np.array(kept, np.int64)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    slope = level = 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(slope * x + level, -30, 30)))
        w = p * (1 - p) + 1e-6
        hessian = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        gradient = np.array([(x * (y - p)).sum() - 0.1 * slope, (y - p).sum() - 0.1 * level])
        change = np.linalg.solve(hessian, gradient)
        slope, level = slope + float(np.clip(change[0], -5, 5)), level + float(np.clip(change[1], -5, 5))
    return slope, level


def evidence(expected: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(expected, 0) + 0.05)


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fit a model to labelled texts.  Without toxic texts every score is low."""
    chosen = _distinct(texts)
    texts, toxic = texts.take(pa.array(chosen)), toxic[chosen].astype(bool)
    bad, good = (texts.filter(pa.array(toxic == side)) for side in (True, False))
    share = max(toxic.mean() if len(toxic) else 0.0, 1e-3)
    counts = [np.zeros(0, np.uint64)]
    for part in map(Tokens, _parts(bad)):
        for tokens, hashes in part.features():
            bounds = np.searchsorted(tokens, part.before)
            counts += [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
    keys, held = np.unique(np.concatenate(counts), return_counts=True)
    keys = keys[held >= 3]
    empty = crf.Field(np.zeros((0, 2)), np.array([0.0, -10.0]), np.zeros((2, 2)))
    if not len(keys):
        return Model(keys, empty, 1.0, float(np.log(share)))
    lexicon = Lexicon(keys)
    in_bad, in_good = _spread(bad, lexicon), _spread(good, lexicon)
    # A feature marks toxicity if chance would hardly make any of all candidates tilt as much.
    # Clean documents may hold some too; the field and the count per text weigh them.
    purity = in_bad / (in_bad + in_good)
    tilt = (in_bad * np.log(purity / share)
            + in_good * np.log(np.maximum(1 - purity, 1e-9) / max(1 - share, 1e-9)))
    marks = (purity > max(0.4, share)) & (tilt > np.log(len(keys)) + 1)
    if not marks.any():
        return Model(keys[:0], empty, 1.0, float(np.log(share)))
    lexicon = Lexicon(lexicon.keys[marks])

    sequences, labels = [], []
    for side, tokens in ((side, Tokens(part)) for side, texts_of in ((1, bad), (0, good)) for part in _parts(texts_of)):
        at, which = tokens.known(lexicon)
        features: dict[int, list[int]] = {}
        for token, feature in zip(at.tolist(), which.tolist()):
            features.setdefault(token, []).append(feature)
        for a, b in zip(tokens.before.tolist(), tokens.before[1:].tolist()):
            windows = {(t - a) // WINDOW for t in at[np.searchsorted(at, a):np.searchsorted(at, b)].tolist()} | {0}
            for window in sorted(windows):
                place = range(a + window * WINDOW, min(b, a + (window + 1) * WINDOW))
                sequences.append([features.get(t, []) for t in place])
                labels.append([side if t in features else 0 for t in place])
    field = crf.fit(sequences, labels, len(lexicon.keys), 2)
    model = Model(lexicon.keys, field, 1.0, 0.0)
    scorer = Scorer(model)
    x = evidence(np.concatenate([scorer.expected(part)[0] for part in _parts(texts)]))
    return model._replace(**dict(zip(("slope", "level"), _logistic(x, toxic))))


class Scorer:
    """Applies a model to slices of texts."""

    def __init__(self, model: Model):
        self.model, self.lexicon, self.chain = model, Lexicon(model.lexicon), crf.PairChain(model.field)

    def expected(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """For each text the expected number of toxic tokens, and the byte spans of tokens
        likelier toxic than not."""
        sums, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        if not len(self.lexicon.keys):
            return sums, spans
        tokens = Tokens(texts)
        at, which = tokens.known(self.lexicon)
        active, firsts = np.unique(at, return_index=True)
        if not len(active):
            return sums, spans
        lifts = np.add.reduceat(self.chain.lift[which], firsts)
        bounds = np.searchsorted(active, tokens.before)
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            a, b = bounds[i], bounds[i + 1]
            places = np.concatenate([[tokens.before[i] - 1], active[a:b], [tokens.before[i + 1]]])
            chances = self.chain.marginals(lifts[a:b].tolist(), (np.diff(places) - 1).tolist())
            sums[i] = sum(chances)
            spans[i] = [(int(tokens.starts[t] - tokens.offsets[i]), int(tokens.ends[t] - tokens.offsets[i]))
                        for t, p in zip(active[a:b], chances) if p >= 0.5]
        return sums, spans

    def __call__(self, texts: pa.Array) -> list:
        sums, spans = self.expected(texts)
        x = self.model.slope * evidence(sums) + self.model.level
        return [1 / (1 + np.exp(-np.clip(x, -30, 30))), _offsets(texts, spans)]


def _offsets(texts: pa.Array, spans: list) -> pa.Array:
    """Byte spans as spans of code points."""
    out = []
    for i, found in enumerate(spans):
        if found:
            raw = texts[i].as_py().encode()
            found = [{"start": (a := len(raw[:s].decode())), "end": a + len(raw[s:e].decode())} for s, e in found]
        out.append(found)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``most`` labelled documents, chosen by a hash of their ids (text, label)."""
    labels = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(doc_id, F.col(label).alias("_label"))
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < int(share * 1_000_000))
    # Bounded by ``most``, so it is sent to the documents, which then need no shuffle.
    return docs.select(doc_id, "text").join(F.broadcast(chosen), doc_id).select("text", "_label")


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Model:
    """Fit on at most about ``most`` labelled documents (labels: doc_id, toxic 0 or 1)."""
    rows = training_rows(docs, labels, "toxic", most).toArrow()
    texts = rows.column("text").combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    return fit(texts, rows.column("_label").to_numpy())


def score(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Append ``score`` (0 to 1) and ``toxic_spans``, the offending passages in code points.

    NULL and empty texts score as texts without toxic words."""
    scorer = Scorer(model)
    return frames.annotate(docs, "text", "score double, toxic_spans array<struct<start: bigint, end: bigint>>",
                           scorer, keep)


def held_out(parts: int, part: int):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the labels takes no part in training."""
    docs = frames.table(spark, folder, "documents")
    model = train(docs, frames.table(spark, folder, "labels").where(~held_out(5, 0)))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")
