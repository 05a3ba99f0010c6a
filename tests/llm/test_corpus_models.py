"""SentencePiece parity, learned models on held-out rows, page extraction, similarity
joins and exact search, each against a plain version on small made-up rows."""

import itertools
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import normalizers

from changeflow.llm import (crf, encoding, language, main_text, near_copies, nearest, piece_model, secret_scan,
                            toxicity)
from llm_rows import documents, odd_texts


def test_pieces_equal_the_sentencepiece_library(spark):
    path, texts = encoding.tokenizer_file("piece_bpe_32k.model"), odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = piece_model.decode(piece_model.encode(documents(spark), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.parity and row.decoded == text


def test_parity_tells_a_wrong_normaliser():
    encoder = piece_model.PieceEncoder(encoding.tokenizer_file("piece_bpe_32k.model"))
    texts = pa.array(["Some Words", "some words", None])
    assert encoder.verified(texts)[1] == [True, True, True]
    encoder.normaliser = normalizers.Sequence([normalizers.Lowercase(), encoder.normaliser])
    assert encoder.verified(texts)[1] == [False, True, True]


def test_words_go_straight_to_the_model():
    encoder = piece_model.PieceEncoder(encoding.tokenizer_file("piece_bpe_32k.model"))
    whole = encoder.tokenizer
    encoder.tokenizer = SimpleNamespace(model=whole.model, decode_batch=whole.decode_batch)
    ids, parity, _ = encoder.verified(pa.array(odd_texts(), pa.string()))
    assert any(map(len, ids)) and all(parity)


@pytest.mark.parametrize("percent,width", [(90, 3), (80, 5)])
def test_components_equal_all_pairs(spark, percent, width):
    rng = random.Random(percent)
    texts = odd_texts()
    for _ in range(6):  # families of copies with a few words changed
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10_000)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = tuple((text or "").encode().lower().split())
        size = min(width, len(found))
        sets.append({found[i:i + size] for i in range(len(found) - size + 1)} if size else set())
    component = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    rows = near_copies.components(documents(spark, texts), width, percent).collect()
    assert sorted(rows) == [(i, len(sets[i]), component[i]) for i in range(len(texts))]


def test_search_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=20).round(1).tolist() for _ in range(300)] + [None, [None] * 20, [float("nan")] * 20, [0.5] * 20]
    vectors += vectors[:3]  # repeated vectors tie
    rows = spark.createDataFrame(list(enumerate(vectors)), "id bigint, vector array<double>")
    found = nearest.best_matches(rows.where("id % 50 = 0"), rows, 5).collect()
    held = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}
    expected = []
    for query in (q for q in held if q % 50 == 0):
        best = sorted((-int(held[query] @ v), i) for i, v in held.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(found) == sorted(expected)
    assert nearest.best_matches(rows.where("id < 0"), rows, 5).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
<header>Site</header><div class="top">Made-up host slogan</div><nav><ul><li>Home<li>News</ul></nav>
<div class="story"><h1>Title {i}</h1><p>First &amp; <b>bold</b>er {i}<br>line<p>Second&nbsp;{i}
<div class="ad">Buy {i}</div></div><section id="comments"><p>I agree {i}</section><footer>(c)</footer></body></html>"""


def test_text_that_all_pages_of_a_host_share_is_left_out(spark):
    rows = [(i, "http://a.test/x", PAGE.format(i=i)) for i in range(30)]
    rows += [(30, "http://b.test/", "<p>Only page"), (31, None, None), (32, "http://b.test/", ""), (33, "x", "<div>a<p>b</div>c</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    for i in range(30):
        assert found[i] == f"Title {i}\n\nFirst & bolder {i} line\n\nSecond {i}"
    assert (found[30], found[31], found[32], found[33]) == ("Only page", "", "", "a\n\nb\n\nc")


@pytest.mark.parametrize("pages", [2, 3, 19])
def test_small_hosts_have_a_template_too(spark, pages):
    rows = [(i, "http://a.test/x", PAGE.format(i=i)) for i in range(pages)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\n\nFirst & bolder {i} line\n\nSecond {i}" for i in range(pages)}


def test_copies_of_an_article_keep_their_table(spark):
    story = '<div class="story"><h1>Title {}</h1>{}<p>Text {}</div><div class="ad">Buy {}</div>'
    table = "<table><tr><td>Made-up figures</table>"
    rows = [(i, "http://a.test/x", story.format("c", table, "c", i) if i < 30 else story.format(i, "", i, i)) for i in range(50)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.text for r in found if r.page_id < 30} == {"Title c\n\nMade-up figures\n\nText c"}


def test_ids_made_from_headings_do_not_drop_text():
    page = """<article><h2 id="cookies">Cookies</h2><p>Bake<section id="related-work"><h2 id="social-impact">Work</h2>
        <p>Text</section><div class="share-buttons">Share</div><div role="navigation">Next</div></article>"""
    assert main_text.main_text(main_text.Tree(page).root, None) == "Cookies\n\nBake\n\nWork\n\nText"
    page = page.replace("article>", "div>")
    assert main_text.main_text(main_text.Tree(page).root, None) == "Cookies\n\nBake\n\nWork\n\nText"


@pytest.mark.parametrize("start", ["<p>", "", "<body><p>", "</head><p>", "<link href=x><style>p{}</style> <div><p>"])
def test_a_head_left_open_ends_where_content_starts(start):
    page = f"<html><head><title>T</title>{start}Text <b>goes</b> on"
    assert main_text.main_text(main_text.Tree(page).root, None) == "Text goes on"


def test_trees_are_aligned_by_all_nodes_below():
    shallow, deep = ["div", [["ul", []]]], ["div", [["ul", [["li", [["p", ["a"]]]]]]]]
    one, two = (main_text.outline(["#root", x]) for x in ([deep, ["hr", []], shallow], [deep]))
    size, pairs = main_text.matching(one, two)
    assert size == 6 and [pair[:2] for pair in pairs] == [(0, 0)]
    one = main_text.outline(["#root", [shallow, ["hr", []], deep]])
    assert [pair[:2] for pair in main_text.matching(one, two)[1]] == [(2, 0)]


def test_field_marginals_equal_summing_all_labellings():
    rng = np.random.default_rng(2)
    field = crf.Field(rng.normal(size=(3, 2)), rng.normal(size=2), rng.normal(size=(2, 2)))
    tokens = [None, 0, None, None, 2, 1, None]
    weight, total = np.zeros(len(tokens)), 0.0
    for labels in itertools.product((0, 1), repeat=len(tokens)):
        score, before = 0.0, 0
        for token, label in zip(tokens, labels):
            score += field.bias[label] + field.transitions[before, label] + (field.weights[token, label] if token is not None else 0)
            before = label
        total += np.exp(score)
        weight += np.exp(score) * np.array(labels)
    chain = crf.PairChain(field)
    found = chain.marginals([float(chain.lift[t]) for t in (0, 2, 1)], [1, 2, 0, 1])
    assert np.allclose(found, (weight / total)[[1, 4, 5]])


def test_toxic_words_are_learned_and_located():
    # Made-up words; "grob..." stands for insults.
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("lami", "tero", "posu", "veni") for b in ("ka", "lo", "rim", "sta", "du")]
    texts, toxic = [], []
    for i in range(400):
        text = rng.choices(words, k=rng.randint(5, 80))
        if i % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(["grobian", "Grobheit,", "grober"])
        texts.append(" ".join(text))
        toxic.append(i % 5 == 0)
    model = toxicity.fit(pa.array(texts[:300]), np.array(toxic[:300]))
    scores, spans = toxicity.Scorer(model)(pa.array([*texts[300:], None, "", "é grobist"]))
    assert [s >= 0.5 for s in scores] == [*toxic[300:], False, False, True]
    assert spans[-1].as_py() == [{"start": 2, "end": 9}]
    nothing = toxicity.fit(pa.array(texts[:9], pa.string()), np.zeros(9))
    assert max(toxicity.Scorer(nothing)(pa.array(texts))[0]) < 0.5


def test_secrets_of_patterns_and_of_the_field(spark):
    # All credentials here are made up for the test.
    rng = random.Random(4)
    key = lambda n, letters="0123456789abcdef": "".join(rng.choices(letters, k=n))
    mixed = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    texts = [f"some words é before token = \"{key(32, mixed)}\" and after" if i % 3 else f"plain words number {i} only" for i in range(90)]
    texts += [None, "", "token: a secret:token:abcdefgh", f"AKIA{'A1' * 9} x", f"use token {key(32, mixed)} today"]
    docs = documents(spark, texts)
    model = secret_scan.train(docs.where("doc_id < 90"))
    found = {r.doc_id: r.secrets for r in secret_scan.find(docs, model, keep=["doc_id"]).collect()}
    assert [tuple(s) for s in found[1]] == [("assign", 20, 20 + len('token = "') + 32)]
    assert not found[0] and not found[90] and not found[91] and not found[92]
    assert [s.kind for s in found[93]] == ["access"]
    assert [s.kind for s in found[94]] == ["tagged"]  # no pattern knows it
    masked = {r.doc_id: r for r in secret_scan.mask(docs, model).collect()}
    assert masked[1].text == "some words é before [assign]\" and after" and masked[0].text == texts[0]


def test_secrets_of_any_shape_are_tagged_whole():
    # All credentials here are made up for the test.
    rng = random.Random(6)
    mixed = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    key = lambda n, letters=mixed: "".join(rng.choices(letters, k=n))
    plain = lambda: " ".join(rng.choices(["note:", "the", "size", "=", "12", "words", "go", "on,", "well-known", "and/or", "2024-05-01", "big"], k=12))
    shapes = [lambda: key(7), lambda: "/".join([key(13), key(7), key(18)]), lambda: f"{key(9)}+{key(20)}",
              lambda: "-".join(key(n, "0123456789abcdef") for n in (8, 4, 4, 4, 12))]
    texts = [f"{plain()} {rng.choice(['password', 'secret', 'api_key'])} {rng.choice(':=')} {rng.choice(shapes)()} {plain()}" if i % 2 else plain()
             for i in range(1600)]
    model = secret_scan.fit(secret_scan.lessons(pa.array(texts)))
    secrets = ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "x7Kq2Rw", "h3Tz9+Lm2QvXc81RtYpAb5", "3f2b8c1d-9a4e-4c7b-8d21-5e6f7a8b9c0d"]
    names = ["aws_secret_access_key =", "pwd:", "key =", "id_key ="]
    held = [f"é the words {name} {secret} go on" for name, secret in zip(names, secrets)]
    found = secret_scan.scan(pa.array([*held, plain(), None, ""]), model)
    assert [[text[s["start"]:s["end"]] for s in spans] for text, spans in zip(held, found)] == [[secret] for secret in secrets]
    assert found[4:] == [[], [], []]


def test_languages_are_told_apart_on_held_out_texts():
    # Made-up words with the endings of four languages.
    rng = random.Random(9)
    ends = {"en": ["ing", "tion", "th"], "de": ["ung", "keit", "sch"], "fr": ["eaux", "ment", "oir"], "es": ["ción", "ando", "ez"]}
    rows = [(code, " ".join(rng.choice("bdlmprst") + rng.choice("aeiou") + rng.choice(ends[code]) for _ in range(30)))
            for _ in range(100) for code in ends]
    codes, texts = np.array([c for c, _ in rows], object), pa.array([t for _, t in rows])
    model = language.fit(language.frequencies(texts[:300]), codes[:300])
    names, scores = language.predict(model, texts[300:])
    assert names.to_pylist() == codes[300:].tolist() and min(scores) > 0.5
    names, scores = language.predict(model, pa.array([None, "", "12 + 3", "漢字"]))
    assert names.to_pylist()[:3] == ["und"] * 3 and names[3].as_py() != "und" and scores[0] == 0
