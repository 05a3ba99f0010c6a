"""The quality ledger against a plain recount of each text."""

import re
from collections import Counter

from changeflow.llm import quality
from llm_rows import documents, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text):
    text = text or ""
    found = WORD.findall(text)
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_a_recount(spark):
    rows = quality.ledger(documents(spark)).collect()
    texts = odd_texts()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[m] for m in quality.MEASURES[:5]) == recount(texts[row.doc_id]), texts[row.doc_id]
        assert row.source == "s" and isinstance(row.failures, int)  # a clashing input column is replaced


def test_policies_and_ablation(spark):
    rows = quality.ledger(documents(spark)).select("doc_id", "failures").cache()
    bits = [r.failures for r in rows.collect()]
    kept = rows.where(quality.passes("prose-1")).count()
    assert kept == sum(not b & quality.mask(quality.POLICIES["prose-1"]) for b in bits) > 0
    for r in quality.ablation(rows, "prose-1").collect():
        bit = quality.mask([r.rule])
        assert r.failed == sum(bool(b & bit) for b in bits)
        assert r.only_by_this == sum(b == bit for b in bits)


def test_empty_table(spark):
    assert quality.ledger(documents(spark, [])).count() == 0
