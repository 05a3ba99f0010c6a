"""License detections: plain mentions against a word-by-word search, and rules on made-up notices."""

import re

import pytest

from changeflow.llm import license_rules, license_scan
from llm_rows import documents, odd_texts


def labels(text):
    return [f.label for f in license_scan.detect(license_scan.folded(text)) if f.rank]


@pytest.mark.parametrize("notice,expected", [
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
    ("Released under the MIT License; docs: CC BY-NC-SA 4.0", ["mit", "cc-by-nc-sa-4.0"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
    ("// SPDX-License-Identifier: BSD-3-Clause-Clear", ["bsd-3-clause-clear"]),
    ("see https://www.apache.org/licenses/LICENSE-2.0", ["apache-2.0"]),
    ("GNU Lesser General Public License v2.1, or GNU General Public License", ["lgpl-2.1", "gpl"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal with the Software without restriction", ["ncsa"]),
    ("3-clause BSD", ["bsd-3-clause"]), ("a climate licensee", []),
])
def test_rules_name_the_license_once(notice, expected):
    assert labels(notice) == expected


def test_every_signature_finds_its_own_tag():
    for tag in license_rules.TAGS:
        assert labels(f"SPDX-License-Identifier: {tag.upper()}") == [tag]


def test_a_detection_inside_a_weaker_one_stays():
    found = [license_scan.Found("a", 2, 4, 6), license_scan.Found("b", 3, 0, 9), license_scan.Found("c", 3, 5, 6),
             license_scan.Found("d", 2, 4, 6), license_scan.Found("e", 0, 4, 5)]
    assert [f.label for f in license_scan.resolved(found)] == ["b", "a", "e"]


def test_words_and_mentions_equal_a_search_word_by_word(spark):
    texts = [*odd_texts(), "CC BY cc-by cc  by", "GNU General\nPublic License. gnu general public licenses", "mit license" * 3,
             "Apache License the MIT-License é cc byé", "The Apache License " * 3000, "éCC by x"]
    docs = documents(spark, texts).withColumnRenamed("failures", "licenses")
    for row in license_scan.scan(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        expected = [(i, label) for label, phrase in license_rules.MENTIONS.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words)
        assert sorted((x.first_word, x.label) for x in row.licenses if x.rank == license_rules.MENTION) == sorted(expected)
        assert set(row.asDict()) == {"doc_id", "text", "lang", "source", "n_words", "licenses"}
    assert license_scan.scan(documents(spark, [])).count() == 0
