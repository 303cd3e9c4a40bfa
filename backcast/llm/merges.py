"""Byte-pair merging of many sequences at once, held as ragged arrays."""

from __future__ import annotations

import json

import numpy as np

#: Rank of a pair that no merge joins.
NO_MERGE = np.int32(2**31 - 1)
_EMPTY = np.uint64(2**64 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeTable:
    """Merge ranks of a byte-level vocabulary in the ``tokenizers`` JSON format.

    ``first[b]`` is the symbol of byte ``b``, and ``last[b]`` its symbol at the
    end of a word (the same one if the vocabulary has no word-end suffix).
    """

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.first = np.array([self.vocabulary[c] for c in letters], np.int32)
        self.last = np.array([self.vocabulary[c + self.suffix] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = self.vocabulary
        self.merged = np.array([ids[a + b] for a, b in pairs] or [0], np.int32)
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], np.uint64)
        self._build(keys)

    def _build(self, keys: np.ndarray) -> None:
        bits = max(4, int(len(keys) * 6).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, _EMPTY)
        self._ranks = np.full(1 << bits, NO_MERGE, np.int32)
        for rank, (key, slot) in enumerate(zip(keys, self._slots(keys).tolist(), strict=True)):
            while self._keys[slot] not in (_EMPTY, key):
                slot = (slot + 1) & self._mask
            if self._keys[slot] == _EMPTY:
                self._keys[slot], self._ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> self._shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol pair, or ``NO_MERGE``."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slots = self._slots(keys)
        found, out = self._keys[slots], self._ranks[slots]
        open_ = np.flatnonzero((found != keys) & (found != _EMPTY))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self._mask
            found = self._keys[slots[open_]]
            out[open_] = self._ranks[slots[open_]]
            open_ = open_[(found != keys[open_]) & (found != _EMPTY)]
        return out

    def symbols(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces as one flat symbol array, and the length of each."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        out = self.first[flat]
        last = (np.cumsum(lengths) - 1)[lengths > 0]
        out[last] = self.last[flat[last]]
        return out, lengths

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to every sequence; return surviving symbols and lengths.

        All sequences advance together.  In each pass every sequence applies
        its pair of lowest rank wherever it occurs, left to right without
        overlap, and sequences without a pair left to merge drop out.
        """
        counts = lengths.copy()
        total = int(lengths.sum())
        at = np.arange(total)  # where each live symbol stands in the input
        out = np.full(total, -1, np.int32)
        sequence = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(total, NO_MERGE, np.int32)
        inner = np.flatnonzero(sequence[:-1] == sequence[1:]) if total else at
        rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            new = np.flatnonzero(np.diff(sequence, prepend=-1))
            sizes = np.diff(new, append=len(symbols))
            best = np.repeat(np.minimum.reduceat(rank, new), sizes)
            live = best != NO_MERGE
            if not live.all():
                out[at[~live]] = symbols[~live]
                symbols, sequence, rank, at, best = (
                    x[live] for x in (symbols, sequence, rank, at, best)
                )
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == best)
            # of touching hits (a pair of equal symbols in a run) take every other one
            order = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, order, 0))
            hit = hit[(order - run) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            np.subtract.at(counts, sequence[hit], 1)
            place = np.cumsum(keep) - 1
            symbols, sequence, rank, at = (x[keep] for x in (symbols, sequence, rank, at))
            changed = np.zeros(len(symbols) + 1, bool)
            changed[place[hit]] = changed[place[hit] - 1] = True
            redo = np.flatnonzero(changed[:-1])
            rank[redo] = NO_MERGE
            redo = redo[redo + 1 < len(symbols)]
            redo = redo[sequence[redo] == sequence[redo + 1]]
            rank[redo] = self.ranks(symbols[redo], symbols[redo + 1])
        return out[out >= 0], counts
