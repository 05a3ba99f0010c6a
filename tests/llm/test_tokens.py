"""Token files and packing: exact round trips through the tokenizers."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from changeflow.llm import encoding, packing, token_files
from llm_rows import documents, odd_texts


def whole(name, texts):
    tokenizer = Tokenizer.from_file(encoding.tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 32])
def test_packed_ids_unpack_from_any_place(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 10_001).astype("<u4")
    packed = token_files.pack(ids, width)
    assert len(packed) == (len(ids) * width + 7) // 8
    for start, stop in ((0, len(ids)), (4096, 4097), (5000, 9999), (3, 3)):
        assert np.array_equal(token_files.unpack(packed, width, start, stop), ids[start:stop])


def test_token_files_hold_every_id_in_order(spark, scratch):
    texts = odd_texts()
    token_files.write_tokens(documents(spark), f"{scratch}/t", encoding.tokenizer_file("word_bpe_49k.json"), end_id=1)
    rows = sorted(token_files.read_tokens(spark, f"{scratch}/t").collect())
    start = 0
    for row, ids in zip(rows, whole("word_bpe_49k.json", texts), strict=True):
        ids = ids + [1]
        assert row.ids == ids and (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_pieces_hold_whole_documents_and_fill_sequences_without_gaps(spark):
    texts = odd_texts()
    pieces = packing.cut_pieces(documents(spark), encoding.tokenizer_file("byte_bpe_50k.json"), 0,
                                capacity=64, with_ids=True).cache()
    rows = sorted(packing.pack(pieces, capacity=64).collect())
    for i, ids in enumerate(whole("byte_bpe_50k.json", texts)):
        mine = [r for r in rows if r.doc_id == i]
        assert np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist() == ids + [0]
        assert all(r.length == 64 for r in mine[1:]) and [r.piece for r in mine] == list(range(len(mine)))
        assert [r.start for r in mine] == np.cumsum([0] + [r.length for r in mine])[:-1].tolist()
    check_layout([(r.sequence_id, r.offset, r.length) for r in rows], 64)


def check_layout(places, capacity):
    ends = Counter()
    for sequence, offset, length in sorted(places):
        assert offset == ends[sequence]
        ends[sequence] += length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_near_the_lower_bound(seed):
    rng, capacity = random.Random(seed), 100
    lengths = [min(capacity, max(1, int(rng.lognormvariate(3, 1)))) for _ in range(rng.choice([0, 1, 40, 3000]))]
    table, counts = packing.plan(Counter(lengths), capacity), Counter(lengths)
    items = [(k, r) for k, n in counts.items() for r in range(n)]
    if items:
        sequence, offset = packing.place(table, *np.array(items).T)
        used = check_layout(list(zip(sequence.tolist(), offset.tolist(), [k for k, _ in items])), capacity)
        least = max(-(-sum(lengths) // capacity), sum(k > capacity // 2 for k in lengths))
        assert used <= least * 1.02 + 1


def best(lengths, capacity):
    """Fewest sequences, by trying every place of every item."""
    fewest = len(lengths)

    def walk(i, rooms):
        nonlocal fewest
        if len(rooms) >= fewest:
            return
        if i == len(lengths):
            fewest = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest.remove(room)
            walk(i + 1, rest + [room - lengths[i]])
        walk(i + 1, rooms + [capacity - lengths[i]])

    walk(0, [])
    return fewest


def test_fixed_sets_belong_to_a_best_packing():
    rng = random.Random(3)
    for _ in range(150):
        lengths = sorted((rng.randint(1, 20) for _ in range(8)), reverse=True)
        fixed, left = packing.fix_dominating(Counter(lengths), 20)
        rest = sorted(Counter(left).elements(), reverse=True)
        assert sorted([*rest, *(x for p, n in fixed for x in p * n)], reverse=True) == lengths
        assert sum(n for _, n in fixed) + best(rest, 20) == best(lengths, 20)


def test_empty_tables(spark, scratch):
    none = documents(spark, [])
    assert packing.pack_documents(none).count() == 0
    token_files.write_tokens(none, f"{scratch}/none", encoding.tokenizer_file("word_bpe_49k.json"), 1)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0
