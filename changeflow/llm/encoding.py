"""Encoding whole texts with a tokenizer file, one distinct piece at a time.

Words repeat far more often than texts do.  A text is cut where its tokenizer always
cuts, each distinct piece is encoded once, and the ids are joined.
"""

from __future__ import annotations

import functools
import itertools
import os
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from changeflow.llm import words

#: Pieces remembered by a Python worker; beyond it the memory starts anew.
REMEMBERED = 800_000
#: Bytes of text that are encoded at a time: the more, the more often words repeat.
SLICE_BYTES = 1 << 21
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: No rule of the word tokenizer joins characters over a space or a newline.
BETWEEN_WORDS = words.byte_set(b" \n")
#: The byte-level tokenizer always cuts before a space that a visible character follows.  The
#: bytes left out above 127 can begin white space.
VISIBLE_START = words.byte_set(set(range(33, 256)) - {127, 0xC2, 0xE1, 0xE2, 0xE3})
#: Both cut between an ASCII letter or digit and an ASCII mark, unless it is an apostrophe.
LETTER, MARK = 1, 2
KIND = np.array([LETTER if chr(b).isalnum() else MARK if b != 39 else 0 for b in range(128)] + [0] * 128, np.uint8)
KIND[:33] = KIND[127] = 0
#: Byte-level vocabularies write each byte as a visible character: those without one of
#: their own in Latin-1 follow from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
WRITTEN = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}
SPACE = chr(WRITTEN[ord(" ")])


class Encoder:
    """Encodes texts to unsigned 32-bit ids.

    ``spaced`` says whether the tokenizer keeps the space before a word as part of it; if not,
    it drops white space."""

    def __init__(self, path: str, spaced: bool):
        self.tokenizer = Tokenizer.from_file(path)
        # Strings of special tokens in a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.normalises = self.tokenizer.normalizer is not None
        self.spaced = spaced
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}         # numbers of the pieces met so far
        self.ids = np.zeros(1 << 16, np.uint32)  # the ids of all of them, one after another
        self.ends = np.zeros(1 << 16, np.int64)  # where those of each end, after a zero

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in a row, and how many there are before each text."""
        data, offsets = words.text_bytes(texts)
        if self.normalises:
            data = LOWER[data]
        if self.spaced:
            starts = np.zeros(len(data), bool)
            starts[:-1] = (data[:-1] == 32) & VISIBLE_START[data[1:]]
            kept = None
        else:
            kept = ~BETWEEN_WORDS[data]
            starts = kept.copy()
            starts[1:] &= ~kept[:-1]
        kind = KIND[data]
        starts[1:] |= kind[1:] * kind[:-1] == LETTER * MARK
        return joined(data, offsets, starts, kept)

    def word(self, piece: str) -> str | None:
        """A word of letters as the model's vocabulary writes it; None for anything else and
        where normalising takes more than lower case."""
        letters = piece.removeprefix(" ") if self.spaced else piece
        if letters.isascii():
            return piece.replace(" ", SPACE) if letters.isalpha() else None
        if not letters.isalpha():
            return None
        if self.normalises:
            letters = "".join(map(str.lower, letters))
            if not unicodedata.is_normalized("NFC", letters) or not letters.isalpha():
                return None
            piece = letters
        return piece.encode().decode("latin-1").translate(WRITTEN)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Plain words go straight to the model, which is several times faster than the whole
        tokenizer; anything else takes the long way."""
        tokenize, out, rest = self.tokenizer.model.tokenize, [], []
        for i, word in enumerate(map(self.word, pieces)):
            if word is None:
                rest.append(i)
                out.append([])
            else:
                out.append([token.id for token in tokenize(word)])
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            out[i] = found.ids
        return out

    def numbers(self, pieces: list[str]) -> np.ndarray:
        """The numbers of distinct pieces, new ones encoded first."""
        if len(self.known) + len(pieces) > REMEMBERED:
            self.forget()
        new = [piece for piece in pieces if piece not in self.known]
        if new:
            found = self.encode_pieces(new)
            first, at = len(self.known), int(self.ends[len(self.known)])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(sizes.sum()))
            self.ids = room(self.ids, at + len(ids))
            self.ends = room(self.ends, first + len(new) + 1)
            self.ids[at:at + len(ids)] = ids
            self.ends[first + 1:first + len(new) + 1] = at + np.cumsum(sizes)
            self.known.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many there are before each text (with the
        total at the end).  NULL counts as empty."""
        pieces, before = self.pieces(texts)
        coded = pieces.dictionary_encode()
        number = self.numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        first = self.ends[number]
        sizes = self.ends[number + 1] - first
        ends = np.append(0, np.cumsum(sizes))
        places = np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[places], ends[before]


    def ended(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The same with ``end_id`` after each text."""
        ids, before = self.encode(texts)
        return np.insert(ids, before[1:], np.uint32(end_id)), before + np.arange(len(before))


def joined(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, kept: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """Cut bytes of texts at ``starts``, and where texts begin, into an array of strings.
    Only ``kept`` bytes stay, if given; each piece must hold one."""
    edges = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts[edges] = True if kept is None else kept[edges]
    at = np.flatnonzero(starts)
    before = np.searchsorted(at, offsets)
    if kept is not None:
        at = (np.cumsum(kept) - 1)[at]
        data = data[kept]
    bounds = np.append(at, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))), before


def room(held: np.ndarray, size: int) -> np.ndarray:
    """The array, or a larger copy if it is too small."""
    return held if size <= len(held) else np.append(held, np.zeros(max(size, len(held)), held.dtype))


def per_text(ids: np.ndarray, before: np.ndarray) -> list[memoryview]:
    """The ids of each text as little-endian 32-bit integers."""
    held = memoryview(ids.astype("<u4", copy=False).tobytes())
    return [held[4 * a:4 * b] for a, b in itertools.pairwise(before.tolist())]


@functools.lru_cache(maxsize=2)
def encoder(path: str, spaced: bool) -> Encoder:
    """One encoder per Python worker and tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path, spaced)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
