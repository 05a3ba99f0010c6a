"""Licenses that documents name, quote or carry, by ordered signature rules.

A rule is a regular expression over words and is tried only on texts that hold its keyword.
Where detections overlap, one that lies within another of the same or a stronger rank is
left out, so "GNU General Public License, version 3" says gpl-3.0 and not gpl as well.
"""

from __future__ import annotations

import functools
from bisect import bisect_right
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from changeflow.llm import frames, license_rules

#: Letters and digits in lower case, a space for all other ASCII characters.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
DETECTIONS = "array<struct<label: string, rank: int, first_word: bigint, words: bigint>>"


class Found(NamedTuple):
    label: str
    rank: int
    start: int
    end: int


@functools.cache
def rules_by_keyword() -> dict[bytes, list[license_rules.Rule]]:
    held: dict[bytes, list] = {}
    for rule in license_rules.rules():
        held.setdefault(rule.keyword, []).append(rule)
    return held


def folded(text: str | None) -> bytes:
    """The words of a text, in lower case from A to Z, with one space around each."""
    return b" %s " % b" ".join((text or "").encode("utf-8", "replace").translate(FOLD).split())


def places(rule: license_rules.Rule, text: bytes) -> list[Found]:
    """All matches of a rule as intervals of words."""
    out, at, word = [], 0, 0
    for match in rule.pattern.finditer(text):
        word += text.count(b" ", at, match.start())
        at = match.start()
        version = ".".join(g.decode() for g in match.groups() if g)
        if rule.label.endswith("{}") and len(version) == 1:
            version += ".0"
        out.append(Found(rule.label.format(version), rule.rank, word, word + match[0].count(b" ")))
    return out


def resolved(found: list[Found]) -> list[Found]:
    """Detections without those that lie within one of the same or a stronger rank.  Of equal
    intervals in a rank the first given stays.  Plain mentions stay and suppress nothing."""
    kept = [f for f in found if f.rank == license_rules.MENTION]
    spans: list[tuple[int, int]] = []   # start and the furthest end of all that start by then
    for rank in range(license_rules.TEXT, len(license_rules.CERTAINTY)):
        furthest, own = 0, []
        for f in sorted((f for f in found if f.rank == rank), key=lambda f: (f.start, -f.end)):
            before = bisect_right(spans, (f.start, float("inf")))
            if f.end > max(furthest, spans[before - 1][1] if before else 0):
                own.append(f)
                furthest = f.end
        kept += own
        reach, merged = 0, []
        for start, end in sorted([*spans, *((f.start, f.end) for f in own)]):
            reach = max(reach, end)
            merged.append((start, reach))
        spans = merged
    return sorted(kept, key=lambda f: (f.start, -f.end, f.rank))


def detect(text: bytes) -> list[Found]:
    """What a folded text says about licenses, overlaps resolved."""
    found = [f for keyword, rules in rules_by_keyword().items() if keyword in text for rule in rules for f in places(rule, text)]
    return resolved(found) if found else found


def scan(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``n_words`` and ``licenses``, the detections of each text in word order.

    A NULL or empty text has no words and no detections; repeated rows are scanned alike.
    Columns of these names in ``docs`` are replaced."""

    def run(texts: pa.Array) -> list:
        held = [folded(text) for text in texts.to_pylist()]
        found = [[{"label": f.label, "rank": f.rank, "first_word": f.start, "words": f.end - f.start} for f in detect(x)] for x in held]
        kind = pa.list_(pa.struct([("label", pa.string()), ("rank", pa.int32()), ("first_word", pa.int64()), ("words", pa.int64())]))
        return [pa.array([x.count(b" ") - 1 if len(x) > 2 else 0 for x in held], pa.int64()), pa.array(found, kind)]

    return frames.annotate(docs, text, f"n_words bigint, licenses {DETECTIONS}", run, keep)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the plain mentions of four common licenses and all licenses found."""
    rows = scan(frames.table(spark, folder, "documents"), keep=["doc_id"])
    mentions = F.filter("licenses", lambda x: x["rank"] == license_rules.MENTION)
    certainty = F.array(*map(F.lit, license_rules.CERTAINTY))

    def listed(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    return rows.select(
        "doc_id", "n_words", F.size(mentions).cast("long").alias("n_base"),
        F.array_min(F.transform(mentions, lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform(mentions, lambda x: x["first_word"])).alias("last_word"),
        listed(mentions).alias("base_labels"), listed(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: F.element_at(certainty, x["rank"] + 1))), F.lit(0.0)).alias("score"),
        "licenses")
