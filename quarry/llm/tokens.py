"""Tokenising whole texts with a public tokenizer file, fast enough for large corpora.

Most of a corpus is made of words seen before. When a tokenizer drops white space and
encodes each word piece on its own, a text's ids are its pieces' ids in a row, so each
distinct piece is encoded once and remembered. Texts outside the plain Latin-1 range, and
texts that may hold a special token's string, always go through the tokenizer as a whole.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Collection
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarry.llm.batches import text_bytes

REMEMBERED_WORDS = 350_000

# Characters whose case, normal form and white-space class are beyond doubt.
_UNUSUAL = re.compile("[^\t\n\r\x20-\x7e\xa1-\xff]")
_PROBES = ("ab cd", "It's  a\ntest, 42!?x", "x\ty é", " LEAD and trail ")


def default_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@contextmanager
def _no_cycle_search():
    """Keep Python from looking for reference cycles. Word lists have none, and with hundreds of
    thousands of remembered words the search takes a quarter of the time."""
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()


class _Memory:
    """Ids by word; words that stay in use outlive those seen once."""

    def __init__(self, learn):
        self._learn = learn
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def of(self, words: Collection[str]) -> dict[str, bytes]:
        new = [w for w in words if w not in self._recent]
        if len(self._recent) + len(new) > REMEMBERED_WORDS:
            self._older, self._recent = self._recent, {}
            new = list(words)
        unknown = []
        for w in new:
            if w in self._older:
                self._recent[w] = self._older[w]
            else:
                unknown.append(w)
        if unknown:
            self._recent.update(zip(unknown, self._learn(unknown)))
        return self._recent


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


def _in_lists(ids: pa.Array, places: pa.Array, lists: pa.Array) -> pa.Array:
    """Ids of whole lists, given the ids of distinct members and each member's place among them."""
    joined, starts = text_bytes(ids.take(places))
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [
        None, pa.py_buffer(starts[lists.offsets.to_numpy()]), pa.py_buffer(joined)])


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes; a null text has none."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._specials = [t["content"] for t in described["added_tokens"]]
        self._pieces = _Memory(self._encode_pieces)
        self._words = _Memory(lambda words: self._encode_words(pc.utf8_lower(pa.array(words, pa.string()))).to_pylist())
        patterns = [p["pattern"]["Regex"]
                    for p in (described["pre_tokenizer"] or {}).get("pretokenizers", [])
                    if p["type"] == "Split" and p["invert"] and "Regex" in p["pattern"]]
        self._piece = patterns[0] if len(patterns) == 1 else None
        # How the vocabulary writes each usual character.
        usual = [c for c in map(chr, range(256)) if not c.isspace() and not _UNUSUAL.match(c)]
        self._written = {ord(c): "".join(p for p, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(c))
                         for c in usual} if self._piece else {}
        try:
            self._by_piece = self._piece is not None and all(
                self._whole(p) == b"".join(self._words.of(p.split())[w] for w in p.split()) for p in _PROBES)
        except pa.ArrowInvalid:  # a pattern that Arrow cannot read
            self._by_piece = False

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        # The model alone numbers a piece; normal forms and white space are settled before.
        tokenize, ids, ends = self._tokenizer.model.tokenize, [], [0]
        for piece in " ".join(pieces).translate(self._written).split(" "):
            ids += [token.id for token in tokenize(piece)]
            ends.append(4 * len(ids))
        coded = np.array(ids, "<u4").tobytes()
        return [coded[lo:hi] for lo, hi in zip(ends, ends[1:])]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of lower-case words, from those of the distinct pieces in them."""
        pieces = pc.split_pattern(pc.replace_substring_regex(words, self._piece, r"\0 "), " ")
        numbered = pieces.flatten().dictionary_encode()
        distinct = _strings(numbered.dictionary)
        ids = self._pieces.of(distinct)
        return _in_lists(pa.array([ids[p] for p in distinct], pa.large_binary()), numbered.indices, pieces)

    def splits(self, text: str) -> bool:
        """Whether the text's ids are the ids of its words in a row."""
        return (self._by_piece and not _UNUSUAL.search(text)
                and not any(s in text for s in self._specials))

    def prefix_counts(self, text: str, ends: list[int]) -> tuple[int, np.ndarray]:
        """Tokens of any text, and of its prefixes up to the given word ends, ascending."""
        coded = self._tokenizer.encode(text, add_special_tokens=False)
        starts, stops = np.array(coded.offsets, np.int64).reshape(-1, 2).T
        piece = np.array([-1 if w is None else w for w in coded.word_ids], np.int64)
        counts = np.searchsorted(starts, ends)
        # Pieces are encoded on their own, so a count holds if a piece ends there.
        last, following = np.maximum(counts - 1, 0), np.minimum(counts, len(piece) - 1)
        holds = (counts == 0) | (stops[last] <= ends) & ((counts == len(piece)) | (piece[last] != piece[following])) \
            if len(piece) else np.ones(len(ends), bool)
        at = before = 0
        for k, end in enumerate(ends) if not holds.all() else ():
            if holds[k]:
                at, before = end, counts[k]
            else:
                counts[k] = before + len(self._tokenizer.encode(text[at:end], add_special_tokens=False).ids)
        return len(piece), counts

    @_no_cycle_search()
    def by_word(self, texts: list[list[str]]) -> dict[str, bytes]:
        """Ids by word for all words of some texts that ``splits`` accepts."""
        return self._words.of(set().union(*texts))

    @_no_cycle_search()
    def encode_all(self, column: pa.Array) -> list[bytes]:
        """Ids of every text of a column."""
        texts = column.to_pylist()
        plain = [bool(t) and self.splits(t) for t in texts]
        words = pc.ascii_split_whitespace(pc.utf8_lower(column.filter(pa.array(plain, pa.bool_()))))
        numbered = words.flatten().dictionary_encode()
        coded = iter(_in_lists(self._encode_words(numbered.dictionary), numbered.indices, words).to_pylist())
        return [next(coded) if by_word else self._whole(text or "") for text, by_word in zip(texts, plain)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process, with the words it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)
