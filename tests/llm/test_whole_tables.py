"""The jobs over whole landed tables, column by column against a plain version, and the
pipeline's stages on odd rows.  All texts, credentials and labels are made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from changeflow.llm import encoding, language, near_copies, packing, piece_model, quality, secret_scan, token_files, toxicity
from llm_rows import odd_texts
from test_quality import recount

ENDS = {"en": ["ing", "tion", "th"], "de": ["ung", "keit", "sch"], "fr": ["eaux", "ment", "oir"]}
KINDS = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
         ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def remainder(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, source, toxic): prose in three languages, odd texts, copies, secrets and insults."""
    rng, out = random.Random(12), []
    for i in range(240):
        lang = rng.choice(list(ENDS))
        text = [rng.choice("bdlmprst") + rng.choice("aeiou") + rng.choice(ENDS[lang]) for _ in range(rng.randint(60, 160))]
        toxic = i % 4 == 1
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["grobian", "Grobheit,", "grober"])
        if i % 9 == 0:
            text.insert(5, rng.choice(["api_key = 'x9Fk+2/ab'", f"AKIA{'Q7' * 9}", "0f" * 16, "password: abc", "deadbeef"]))
        out.append((i, " ".join(text), lang, "s", int(toxic)))
    out += [(240 + i, text, None, None, 0) for i, text in enumerate(odd_texts())]
    return out + [(300, out[7][1], "en", "s", int(7 % 4 == 1)), (301, out[8][1] + " more", "en", "s", 0)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([r[:4] for r in rows], "doc_id bigint, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], 1, r[4]) for r in rows], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(frame):
    found = {r.doc_id: r for r in frame.collect()}
    assert len(found) == frame.count()
    return found


def test_token_files(spark, rows, folder):
    tokenizer, start = Tokenizer.from_file(encoding.tokenizer_file("word_bpe_49k.json")), 0
    tokenizer.encode_special_tokens = True
    found = by_id(token_files.document_tokens(spark, folder))
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[doc_id][:4] == (doc_id, start, len(ids), crc(ids))
        start += len(ids)


def test_packed_sequences(spark, rows, folder):
    tokenizer = Tokenizer.from_file(encoding.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, room = {}, {}
    for r in packing.document_sequences(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], 0
        mine = sorted(pieces.pop(doc_id), key=lambda r: r.piece)
        assert len(mine) == -(-len(ids) // 2048)
        for number, r in enumerate(mine):
            assert (r.piece, r.start, r.ids_crc32) == (number, at, crc(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    assert not pieces
    for places in room.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def test_pieces(spark, rows, folder):
    found = by_id(piece_model.document_pieces(spark, folder))
    assert len(found) == len(rows) and all(r.parity and r.round_trip for r in found.values())


def test_quality(spark, rows, folder):
    found = by_id(quality.document_quality(spark, folder))
    for doc_id, text, *_ in rows:
        n_words, *_, repeated = expected = recount(text)
        r = found[doc_id]
        assert r[1:6] == expected
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (r.base_failed and r.kept)
    assert sum(r.kept for r in found.values()) > 200


def test_secrets(spark, rows, folder):
    found = by_id(secret_scan.document_secrets(spark, folder))
    for doc_id, text, *_ in rows:
        spans = sorted((m.start(), order, kind, m.end()) for order, (kind, pattern, least) in enumerate(KINDS)
                       for m in re.finditer(pattern, text or "") if len(m[1]) >= least)
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        r = found[doc_id]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[2] == kind for s in spans) for kind, *_ in KINDS)
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) or not listed


def test_linked_documents(spark, rows, folder):
    found = by_id(near_copies.linked_documents(spark, folder))
    assert len(found) == len(rows)
    assert found[300].component_id == 7 and found[301].component_id == 8 and found[9].component_id == 9
    assert found[240][1:] == (0, 240)  # no text


def test_languages(spark, rows, folder):
    found = by_id(language.document_languages(spark, folder))
    right = [found[i].lang_pred == lang for i, _, lang, *_ in rows[:240] if remainder(i, 4) == 2]
    assert len(right) > 30 and np.mean(right) > 0.95
    for doc_id, text, *_ in rows:
        r = found[doc_id]
        assert r.held_out == (remainder(doc_id, 4) == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, text or "")))


def test_toxicity(spark, rows, folder):
    found = by_id(toxicity.document_toxicity(spark, folder))
    right = [found[i].predicted == toxic for i, _, _, _, toxic in rows if remainder(i, 5) == 0]
    assert len(right) > 30 and np.mean(right) > 0.9
    assert all(r.held_out == (remainder(i, 5) == 0) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for i, r in found.items())


def test_pipeline_keeps_clean_documents_whole(spark, rows, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    clean = {i for i, _, _, _, toxic in rows[:240] if not toxic}
    assert len(clean - kept) <= len(clean) // 20
    assert len(kept & {i for i, *_, toxic in rows if toxic}) <= 3
    assert not kept & {240, 241, 300, 301}


ODD = [(None, "no id"), (None, None), (1, None), (2, ""), (None, "no id")]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_take_odd_rows_and_clashing_columns(spark, rows, folder, name, stage):
    taken = ["score", "failures", "component_id", "secrets", "n", "_row"]
    docs = spark.createDataFrame([(*r[:2], *["x"] * len(taken)) for r in ODD + rows[10:40]],
                                 "doc_id bigint, text string, " + ", ".join(f"{c} string" for c in taken))
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert {r[2:] for r in found.collect()} == {("x",) * len(taken)}
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_repeated_rows_stay_once(spark, rows, folder):
    texts = [r[:2] for r in rows[:6]]
    docs = spark.createDataFrame([*texts, texts[2], (9, texts[3][1]), (None, "a"), (None, "a")], "doc_id bigint, text string")
    found = corpus_pipeline.drop_near_copies(spark, docs, folder).collect()
    assert sorted(found, key=str) == sorted([*texts, (None, "a")], key=str)
