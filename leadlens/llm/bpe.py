"""Byte-pair encoding of many words at once with numpy arrays.

Reads the ``.json`` files of the ``tokenizers`` library whose words are cut out by a
pattern, turned into bytes and closed with an end-of-word mark.  All words of a call
lie in one ragged array.  In each round every word applies its lowest-ranked pair, at
all places where it occurs, so the number of rounds is that of the longest merge
history, not of the words.  Ids are those that the library gives without added tokens.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

_NONE = np.int64(2**62)
KNOWN_BYTES = 250_000_000  # what the words whose result a task keeps may take; the rest is worked out again
_SLOT_BITS = 18


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


class ArrayBpe:
    def __init__(self, definition: str):
        """``definition``: the text of the tokenizer file."""
        spec = json.loads(definition)
        split, byte_level = spec["pre_tokenizer"]["pretokenizers"]
        if split["type"] != "Split" or byte_level["type"] != "ByteLevel" or spec["model"]["type"] != "BPE":
            raise ValueError("only byte-pair tokenizers that cut words by a pattern are supported")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must match literally")
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        self.lowers = [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": r"\s+"}
        self.normalizer = Tokenizer.from_str(definition).normalizer
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        vocab, mark = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        signs = _byte_signs()
        self.inner = np.array([vocab[c] for c in signs], np.int64)
        self.last = np.array([vocab[c + mark] for c in signs], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int64)  # pairs by hash, each in the first free slot
        self.ranks = np.full(1 << _SLOT_BITS, _NONE)
        for rank, (slot, key) in enumerate(zip(_slot(keys).tolist(), keys.tolist(), strict=True)):
            while self.slots[slot] not in (-1, key):
                slot = (slot + 1) % len(self.slots)
            self.slots[slot], self.ranks[slot] = key, min(rank, self.ranks[slot])
        tail = len(mark)
        self.merged = np.array([vocab[(a[:-tail] if tail and a.endswith(mark) else a) + b] for a, b in pairs], np.int64)

    def words(self, chunk: str) -> list[str | int]:
        """The words of a text, or ids where it has a special token."""
        if self.special_pattern and self.special_pattern.search(chunk):
            parts = self.special_pattern.split(chunk)
            return [w for p in parts for w in ([self.special[p]] if p in self.special else self.pattern.findall(self.normalizer.normalize_str(p)))]
        return self.pattern.findall(self.normalizer.normalize_str(chunk))

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in a row, and the bounds of each chunk's ids.

        A chunk is any text; the pieces between blanks and line feeds of a longer text
        give the same ids as the whole.
        """
        # most words are plain ASCII, for which the normalizer only lowers capitals
        simple = [self.lowers and c.isascii() and c.isprintable() for c in chunks]
        others = " ".join(c for c, s in zip(chunks, simple, strict=True) if not s)
        normal = self.normalizer.normalize_str(others).split(" ") if others else [""] * simple.count(False)
        if len(normal) == simple.count(False) and not (self.special_pattern and self.special_pattern.search(" ".join(chunks))):
            rest = iter(normal)
            whole = [c.lower() if s else next(rest) for c, s in zip(chunks, simple, strict=True)]
            words = [[w] if w.isascii() and w.isalpha() else self.pattern.findall(w) for w in whole]
            flat, special = [w for ws in words for w in ws], []
        else:  # white space or special tokens inside some chunk
            words = [self.words(c) for c in chunks]
            flat = [w for ws in words for w in ws]
            special = [i for i, w in enumerate(flat) if isinstance(w, int)]
        coded = [w.encode() if isinstance(w, str) else b"\0" for w in flat]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(coded), np.uint8)
        ids = self.inner[data]
        ids[ends - 1] = self.last[data[ends - 1]]
        for i in special:
            ids[ends[i] - 1] = flat[i]
        ids, owner = self.merge(ids, np.repeat(np.arange(len(flat)), sizes))
        first_word = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))))
        return ids, np.searchsorted(owner, first_word)

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, _NONE for pairs that don't merge."""
        slot = _slot(keys)
        found = self.slots[slot]
        rank = np.where(found == keys, self.ranks[slot], _NONE)
        left = np.flatnonzero((found != keys) & (found != -1))
        while len(left):
            slot[left] = (slot[left] + 1) % len(self.slots)
            found = self.slots[slot[left]]
            same = found == keys[left]
            rank[left[same]] = self.ranks[slot[left[same]]]
            left = left[~same & (found != -1)]
        return rank

    def merge(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges; ``owner`` is the rising number of the word that each symbol belongs to."""
        done_ids, done_owner = [], []
        while len(ids):
            rank = np.full(len(ids), _NONE)
            inside = np.flatnonzero(owner[:-1] == owner[1:])
            rank[inside] = self.rank(ids[inside] << 32 | ids[inside + 1])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            over = lowest == _NONE
            done_ids.append(ids[over])
            done_owner.append(owner[over])
            hit = (rank == lowest) & ~over
            places = np.flatnonzero(hit)
            if len(places):  # in a run such as "aaa" every second pair overlaps the one before
                run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
                odd = (np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))) % 2 == 1
                places = places[~odd]
            ids = ids.copy()
            ids[places] = self.merged[rank[places]]
            stay = ~over
            stay[places + 1] = False
            ids, owner = ids[stay], owner[stay]
        if not done_ids:
            return ids, owner
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]


def _byte_signs() -> list[str]:
    """The character that stands for each byte: printable Latin-1 ones for themselves, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


@lru_cache(maxsize=2)
def encoder(definition: str) -> ArrayBpe:
    """One encoder per Python worker and tokenizer."""
    return ArrayBpe(definition)


def pieces(text: str, bpe: ArrayBpe) -> list[str]:
    """The parts of a text between blanks and line feeds, which no token crosses.

    Where capitals don't matter they are lowered at once, so fewer words are new.
    """
    if bpe.lowers and text.isascii():
        small = text.lower()
        text = text if any(s in small for s in bpe.special) else small
    return text.replace("\n", " ").split(" ")


GROUP_CHARS = 2_000_000  # text taken apart at once


class KnownPieces(dict):
    """Pieces of text and their results, with the bytes that they take, about."""

    size = 0

    def room_for(self, pieces: set[str]) -> bool:
        """Whether the pieces fit in; if so they are counted."""
        size = sum(200 + 5 * len(p) for p in pieces)  # a result may hold four bytes for each letter
        if self.size + size > KNOWN_BYTES:
            return False
        self.size += size
        return True

    def clear(self) -> None:
        super().clear()
        self.size = 0


def by_piece(texts: Iterable[str | None], bpe: ArrayBpe, known: KnownPieces, encode: Callable[[list[str]], Iterable]) -> Iterator[list]:
    """For each text, what ``encode`` gives for its pieces in order; null counts as empty.

    Repeated pieces are looked up in ``known``, which takes at most KNOWN_BYTES or
    what the pieces of one group of texts take.
    """
    group: list[list[str]] = []
    chars = 0

    def flush() -> Iterator[list]:
        new = set().union(*group).difference(known)
        if not known.room_for(new):
            known.clear()
            new = set().union(*group)
            known.room_for(new)
        if new:
            known.update(zip(new, encode(list(new)), strict=True))
        for split in group:
            yield [known[p] for p in split]

    for text in texts:
        group.append(pieces(text or "", bpe))
        chars += len(text or "")
        if chars > GROUP_CHARS:
            yield from flush()
            group, chars = [], 0
    yield from flush()
