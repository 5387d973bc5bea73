"""Sets of word n-grams, hashed to 64 bits."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_PLACE = _RANDOM.integers(1, 1 << 62, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin and end among them."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    inside = np.flatnonzero(~_IS_SPACE[data])
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(len(begins), np.int64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    size = np.diff(first, append=len(inside))
    place = inside - np.repeat(inside[first], size)
    hashes = np.add.reduceat(_BYTE[data[inside]] * _PLACE[place & 4095], first)
    return mix(hashes + size.astype(np.uint64)), np.searchsorted(inside[first], begins)


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words in each text.

    Words lie between ASCII white space and A-Z is lower-cased. A text with
    fewer words has one run, all of them; one without words has none.
    """
    hashes, bounds = _word_hashes([t or b"" for t in texts])
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        runs += hashes[k:k + len(runs)] * _PLACE[k]
    runs = mix(runs)
    result = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= words or start == end:
            result.append(np.unique(runs[start:end - words + 1]) if end > start else runs[:0])
        else:
            result.append(mix((hashes[start:end] * _PLACE[:end - start]).sum(keepdims=True) + np.uint64(end - start)))
    return result


def set_digest(tokens: np.ndarray) -> int:
    """One signed 64-bit number for a set, the same for equal sets."""
    total = mix(tokens ^ np.uint64(0x9E3779B97F4A7C15)).sum(keepdims=True) + np.uint64(len(tokens))
    return int(mix(total).view(np.int64)[0])
