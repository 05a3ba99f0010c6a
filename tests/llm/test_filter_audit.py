"""The filter audit against running the filters one after another in every order."""

import itertools
import random
import re
from collections import Counter

from changeflow.llm import filter_audit


def failures(rows):
    """Per row the letters of the filters that it fails."""
    out = []
    for i, (doc, text, _) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and d < doc for d, t, _ in rows)}.items() if fails})
    return out


def test_steps_equal_running_the_filters_in_every_order(spark):
    rng = random.Random(12)
    def text():
        words = [rng.choice(["één", "two", "Three", "FOUR", "#5", "six"][:rng.choice([3, 4, 6])]) + str(rng.randrange(rng.choice([9, 900])))
                 for _ in range(rng.choice([3, 150, 199, 200, 260]))]
        return rng.choice([" ", "\n", "\t  "]).join(words)
    texts = [text() for _ in range(60)]
    rows = [(i * 3, rng.choice([*texts, None, "", " "]), rng.choice(["a", "b", "", None])) for i in range(160)]
    labels = {i * 3: (rng.choice([0, 1]), rng.choice([0, 1])) for i in rng.sample(range(160), 70)}
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id bigint, text string, source string, part string, n_words int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(
        docs, spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int")).collect()}
    failed, expected, total = failures(rows), {}, Counter()
    for part in {source or "" for *_, source in rows}:
        mine = [(fails, *labels.get(doc, (0, 0))) for (doc, _, source), fails in zip(rows, failed) if (source or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                total[part, name] += len(gone)
                expected[part, "".join(order), step] = (len(left), len(gone), sum(name in x[0] for x in mine) - len(gone),
                                                        sum(x[0] == {name} for x in mine), sum(x[1] for x in gone), sum(x[2] for x in gone))
    assert found == {key: (*values, total[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def test_no_documents_and_repeated_rows(spark):
    schema, labels = "doc_id bigint, text string, source string", spark.createDataFrame([(1, 1, 1), (1, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit(spark.createDataFrame([], schema), labels).count() == 0
    docs = spark.createDataFrame([(1, "same", "s"), (1, "same", "s"), (None, "same", "s")], schema)
    first = filter_audit.audit(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (1, 2, 1, 1)
