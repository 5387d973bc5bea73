"""Token ids of many plain words at once, by the merge rules of a byte-level BPE tokenizer with word ends.

All words of one length go through the merges together: each round joins the
pair of lowest rank in every word, the leftmost of equals, as a tokenizer does
word by word.
"""

from __future__ import annotations

import json
import re

import numpy as np

# Lower-case letters of Latin-1: no tokenizer rule splits or changes words of these.
PLAIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
_NO_MERGE = 1 << 40


def byte_letters() -> list[str]:
    """The letter that byte-level tokenizers write for each byte: itself if it is visible, else one after U+00FF."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class LetterMerges:
    """Merge rules of the tokenizer file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._width = max(vocab.values()) + 1
        pair = np.array([vocab[a] * self._width + vocab[b] for a, b in pairs], np.int64)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self._rank = np.argsort(pair)
        self._pair = pair[self._rank]
        letters = byte_letters()
        self._inner = np.array([vocab[c] for c in letters], np.int64)
        self._last = np.array([vocab[c + end] for c in letters], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self._width + right
        place = np.minimum(np.searchsorted(self._pair, pair), len(self._pair) - 1)
        return np.where(self._pair[place] == pair, self._rank[place], _NO_MERGE)

    def _merge(self, tokens: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(row numbers, their final tokens) of words that have one row of ``tokens`` each."""
        rows, finished = np.arange(len(tokens)), []
        ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
        while tokens.shape[1] > 1 and len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            if (done := best == _NO_MERGE).any():
                finished.append((rows[done], tokens[done]))
                rows, tokens, ranks, at, best = (x[~done] for x in (rows, tokens, ranks, at, best))
            tokens[np.arange(len(rows)), at] = self._merged[best]
            # The right one of the pair goes; only the pairs beside the new token get new ranks.
            kept = np.arange(tokens.shape[1] - 1)
            tokens = np.take_along_axis(tokens, kept + (kept > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, kept[:-1] + (kept[:-1] >= at[:, None]), axis=1)
            for side in (at - 1, at):
                has = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[has, side[has]] = self._ranks(tokens[has, side[has]], tokens[has, side[has] + 1])
        return [*finished, (rows, tokens)]

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` (of PLAIN_WORD) in a row, and how many each has."""
        length = np.array([len(w) for w in words], np.int64)
        letters, begin = np.frombuffer(b"".join(words), np.uint8), np.cumsum(length) - length
        size, found = np.zeros(len(words), np.int64), []
        for own_length in np.unique(length):
            own = np.flatnonzero(length == own_length)
            read = letters[begin[own][:, None] + np.arange(own_length)]
            tokens = self._inner[read]
            tokens[:, -1] = self._last[read[:, -1]]
            for rows, merged in self._merge(tokens):
                size[own[rows]] = merged.shape[1]
                found.append((own[rows], merged))
        begin, ids = np.cumsum(size) - size, np.empty(size.sum(), np.uint32)
        for rows, merged in found:
            ids[begin[rows][:, None] + np.arange(merged.shape[1])] = merged
        return ids, size
