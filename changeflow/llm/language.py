"""The language of texts: first its family, then the language within the family.

Both decisions are made by linear support vector machines between pairs.  Their features
are the frequencies of a text's three-byte sequences.  A linear score of frequencies is
the mean of one weight per place in the text, so a whole text of any length is scored by
looking up its places.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from changeflow.llm import frames, words
from changeflow.llm.toxicity import held_out

#: Texts of each language that the machines are fitted on, about.
TRAINING_ROWS = 1000
FEATURES = 1 << 12
UNKNOWN = "und"
#: Language families by ISO 639-1 codes; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl nb nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
}
FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
#: Letters fold to lower case; all that is no letter counts as a space.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)
ASCII_LETTERS = words.byte_set([*range(65, 91), *range(97, 123)])


class Machine(NamedTuple):
    """Tells ``first`` (positive) from ``second``."""
    first: str
    second: str
    weights: np.ndarray
    level: float


class Model(NamedTuple):
    languages: dict[str, list[str]]   # by family
    between_families: list[Machine]
    within: dict[str, list[Machine]]


def _places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature of each letter's place, the places before each text, and the bytes."""
    data, offsets = words.text_bytes(texts)
    folded = np.concatenate([[32], FOLD[data], [32]]).astype(np.uint32)
    folded[offsets[(offsets > 0) & (offsets < len(data))] + 1] |= np.uint32(256)  # another text begins
    mixed = (folded[:-2] * np.uint32(0x9E3779B1)) ^ (folded[1:-1] * np.uint32(0x85EBCA77)) ^ (folded[2:] * np.uint32(0xC2B2AE3D))
    at = np.flatnonzero(FOLD[data] != 32)
    features = ((mixed[at] * np.uint32(0x27D4EB2F)) >> np.uint32(20)).astype(np.int64)
    return features, np.searchsorted(at, offsets), data, offsets


def frequencies(texts: pa.Array) -> np.ndarray:
    """Texts x features."""
    features, before, _, _ = _places(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, a, b in zip(out, before, before[1:]):
        if b > a:
            row += np.bincount(features[a:b], minlength=FEATURES) / (b - a)
    return out


def fit_machine(first: str, second: str, x: np.ndarray, side: np.ndarray, steps: int = 150) -> Machine:
    """Least squared hinge loss by accelerated gradient steps; ``side`` is 1 or -1."""
    scale = x.std(0) + 1e-4
    x = np.hstack([x / scale, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(12):  # the steepest curvature bounds the step
        probe = x.T @ (share * (x @ probe))
        steepest = float(np.linalg.norm(probe))
        probe /= max(steepest, 1e-12)
    rate = 1 / (2 * steepest + 1e-3)
    w = before = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - before)
        short = np.maximum(0, 1 - side * (x @ ahead))
        before, w = w, ahead - rate * (1e-3 * ahead - 2 * (x.T @ (share * side * short)))
    return Machine(first, second, (w[:-1] / scale).astype(np.float64), float(w[-1]))


def fit(x: np.ndarray, languages: np.ndarray) -> Model:
    """Fit on frequencies and language codes."""
    families = np.array([FAMILY.get(code, code) for code in languages])
    members = {f: sorted(set(languages[families == f])) for f in sorted(set(families))}

    def machines(names, labels):
        out = []
        for a, b in itertools.combinations(names, 2):
            chosen = (labels == a) | (labels == b)
            out.append(fit_machine(a, b, x[chosen], np.where(labels[chosen] == a, 1, -1).astype(np.float32)))
        return out

    return Model(members, machines(members, families), {f: machines(codes, languages) for f, codes in members.items()})


def _decide(names: list[str], machines: list[Machine], margins) -> tuple[np.ndarray, np.ndarray]:
    """The winner of each text among ``names`` (its place) and how clearly it won (0 to 1)."""
    count = margins.count
    votes, least = np.zeros((count, len(names))), np.full((count, len(names)), 30.0)
    for machine in machines:
        margin = margins(machine)
        for name, side in ((machine.first, margin), (machine.second, -margin)):
            place = names.index(name)
            votes[:, place] += (side > 0) + 0.01 * np.tanh(side)
            least[:, place] = np.minimum(least[:, place], side)
    winner = votes.argmax(1)
    return winner, 1 / (1 + np.exp(-3 * np.clip(least[np.arange(count), winner], -10, 10)))


class Margins:
    def __init__(self, features: np.ndarray, before: np.ndarray):
        self.features, self.before, self.count = features, before, len(before) - 1
        self.sizes = np.maximum(1, np.diff(before))

    def __call__(self, machine: Machine) -> np.ndarray:
        sums = np.append(0.0, np.cumsum(machine.weights[self.features]))
        return np.diff(sums[self.before]) / self.sizes + machine.level


def predict(model: Model, texts: pa.Array) -> list:
    """Language and score of each text; ``und`` and 0 without letters."""
    features, before, data, offsets = _places(texts)
    margins, names = Margins(features, before), list(model.languages)
    out, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if names:
        family, sure = _decide(names, model.between_families, margins)
        for i, name in enumerate(names):
            mine = family == i
            if mine.any():
                codes = model.languages[name]
                winner, clear = _decide(codes, model.within[name], margins)
                out[mine], score[mine] = np.array(codes, object)[winner[mine]], (sure * clear)[mine]
    for i in np.flatnonzero(words.per_text(ASCII_LETTERS[data], offsets) == 0).tolist():
        if not any(map(str.isalpha, texts[i].as_py() or "")):
            out[i], score[i] = UNKNOWN, 0.0
    return [pa.array(out.tolist(), pa.string()), score]


def train(docs: DataFrame, most: int = TRAINING_ROWS) -> Model:
    """Fit on about ``most`` documents of each language, chosen by a hash of their ids."""
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return Model({}, [], {})
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, int(1_000_000 * min(1, most / n)))))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")])
    rows = frames.annotate(chosen, "text", "x binary", lambda texts: [
        pa.array([row.tobytes() for row in frequencies(texts)], pa.binary())], ["lang"]).toArrow()
    x = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit(x, np.array(rows.column("lang").to_pylist(), object))


def identify(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1).  Only the text is looked at."""
    return frames.annotate(docs, "text", "lang_pred string, score double", lambda texts: predict(model, texts), keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter takes no part in training."""
    docs = frames.table(spark, folder, "documents")
    found = identify(docs, train(docs.where(~held_out(4, 2))), ["doc_id"])
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
