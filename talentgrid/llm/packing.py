"""Pack tokenized documents into sequences of fixed capacity by harmonic packing.

Pieces are sorted into classes by length: class j holds pieces that fit j to a
sequence. Every worker fills one open sequence per class with exactly j pieces,
so it needs no other worker's data and keeps only a few sequences in memory.
Documents may be cut, and are cut at lengths that fill their class.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from talentgrid.llm.batches import chunks, text_bytes
from talentgrid.llm.letter_merges import PLAIN_WORD, LetterMerges

CAPACITY = 2048
END_OF_DOCUMENT = 1
# Pieces shorter than CAPACITY / CLASSES share sequences without a fixed count.
CLASSES = 16
# A piece stays whole when a sequence full of its like would waste no more than this part.
TOLERATED_WASTE = 0.02
# Longer words are rare; the tokenizer takes them one by one.
LONGEST_MERGED = 40
# Words whose ids a worker process remembers, about 200 bytes each.
REMEMBERED_WORDS = 500_000

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class WordTokenizer:
    """Token ids of texts, for a tokenizer that lower-cases, drops white space and never joins words across it.

    Each word is tokenized once and remembered, as most words of a text are
    frequent ones. A comma or full stop after a letter is a token of its own.
    Words of plain letters need only the tokenizer's merge rules.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._merges = LetterMerges(path)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[bytes, int] = {}
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _remember(self, words: list[bytes], ids: np.ndarray, size: np.ndarray) -> None:
        self._number.update(zip(words, range(len(self._number), len(self._number) + len(words)), strict=True))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(size)])
        self._ids = np.concatenate([self._ids, ids])

    def _ids_of(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words with these numbers in a row, and how many each has."""
        size = self._starts[number + 1] - self._starts[number]
        before = np.cumsum(size) - size
        return self._ids[np.arange(size.sum()) + np.repeat(self._starts[number] - before, size)], size

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of every word, -1 if it is new."""
        return np.fromiter(map(self._number.get, words, repeat(-1)), np.int64, len(words))

    def _learn(self, words: list[bytes]) -> None:
        marked = [w for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalpha()]
        plain = {*words}.difference(marked)
        plain.update(w[:-1] for w in marked)
        plain = (plain | {b".", b","}) - self._number.keys()
        letters = [w for w in plain if len(w) <= LONGEST_MERGED and PLAIN_WORD.fullmatch(w)]
        if letters:
            self._remember(letters, *self._merges(letters))
        if others := list(plain.difference(letters)):
            found = self._tokenizer.encode([w.decode("utf-8", "replace") for w in others], is_pretokenized=True,
                                           add_special_tokens=False)
            self._remember(others, np.array(found.ids, np.uint32), np.bincount(found.word_ids, minlength=len(others)))
        ids, size = self._ids_of(self._numbers([part for w in marked for part in (w[:-1], w[-1:])]))
        self._remember(marked, ids, size.reshape(-1, 2).sum(axis=1))

    def __call__(self, texts: list[bytes | None], last: int) -> list[np.ndarray]:
        """Ids of each text, then ``last``; a missing text counts as empty."""
        if len(self._number) > REMEMBERED_WORDS:
            self._forget()
        # Special tokens keep their case.
        lowered = pa.array([t if b"<|" in t else t.lower() for t in (t or b"" for t in texts)], pa.binary())
        split = pc.ascii_split_whitespace(lowered.view(pa.string()))
        word = split.flatten().dictionary_encode()
        words = word.dictionary.view(pa.binary()).to_pylist()
        number = self._numbers(words)
        if (new := np.flatnonzero(number < 0)).size:
            unknown = [words[i] for i in new.tolist()]
            self._learn(unknown)
            number[new] = self._numbers(unknown)
        ids, size = self._ids_of(number[word.indices.to_numpy()])
        ends = np.append(0, np.cumsum(size))[split.offsets.to_numpy()]
        return [np.append(ids[start:end], np.uint32(last)) for start, end in pairwise(ends.tolist())]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process; it still knows the words of the process's earlier tasks."""
    return WordTokenizer(path)


@lru_cache(maxsize=None)
def cut(length: int, capacity: int = CAPACITY) -> tuple[int, ...]:
    """Lengths of the pieces into which a rest of ``length`` < capacity ids is cut.

    A length just under capacity / j stays whole; any other gives up a piece
    of the next lower capacity / j, and what remains is cut in the same way.
    """
    fits = capacity // length if length else 0
    if not fits:
        return (length,) if length else ()
    if fits >= CLASSES or capacity - fits * length <= TOLERATED_WASTE * capacity:
        return (length,)
    piece = capacity // (fits + 1)
    return (piece, *cut(length - piece, capacity))


class HarmonicPacker:
    """Assigns pieces to the sequences of one worker; ids of sequences start at ``first_sequence``."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.capacity, self._next = capacity, first_sequence
        self._open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        sequence, self._next, offset = self._next, self._next + 1, 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), total, sequence, offset
            offset += len(ids)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Cut a document and yield the pieces of all sequences that are full."""
        total, start = len(ids), 0
        whole = total // self.capacity
        for length in [self.capacity] * whole + list(cut(total % self.capacity, self.capacity)):
            piece = (doc_id, start, ids[start:start + length], total)
            start += length
            fits = self.capacity // length
            if fits >= CLASSES:
                yield from self._add_short(piece)
                continue
            group = self._open.setdefault(fits, [])
            group.append(piece)
            if len(group) == fits:
                yield from self._close(self._open.pop(fits))

    def _add_short(self, piece: tuple) -> Iterator[tuple]:
        """Short pieces follow one another; the one that reaches the end of a sequence is cut there."""
        group = self._open.setdefault(CLASSES, [])
        room = self.capacity - sum(len(p[2]) for p in group)
        doc_id, start, ids, total = piece
        group.append((doc_id, start, ids[:room], total))
        if len(ids) >= room:
            yield from self._close(self._open.pop(CLASSES))
            if len(ids) > room:
                self._open[CLASSES] = [(doc_id, start + room, ids[room:], total)]

    def finish(self) -> Iterator[tuple]:
        """Join the sequences left open, cutting freely; the last ones have powers of two as lengths."""
        rest = [p for pieces in self._open.values() for p in pieces]
        self._open, left = {}, sum(len(p[2]) for p in rest)
        while left:
            room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            group = []
            while room:
                doc_id, start, ids, total = rest.pop()
                group.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.append((doc_id, start + room, ids[room:], total))
                room -= len(group[-1][2])
            left -= size
            yield from self._close(group)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECES, strict=True)],
                                      schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text; other columns are ignored) and pack them.

    ``capacity`` is a power of two, and ``tokenizer_path`` a file that every
    executor can read. Returns one row per piece: doc_id, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (of the whole document), ``sequence_id`` and ``offset``
    (ids of the sequence before it). Each id of a document, and the end mark
    after it, is in exactly one piece. A NULL or empty text gives the end mark
    alone, and repeated rows are packed each for itself.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(TaskContext.get().partitionId() << 36, capacity)
        for batch in chunks(batches):
            tokens = word_tokenizer(tokenizer_path)(text_bytes(batch.column("text")), END_OF_DOCUMENT)
            rows = [row for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens, strict=True)
                    for row in packer.add(doc_id, ids)]
            if rows:
                yield _record_batch(rows)
        if rows := list(packer.finish()):
            yield _record_batch(rows)

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
