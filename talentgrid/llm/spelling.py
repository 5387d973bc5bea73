"""Group spelling variants: words one letter apart, by a join over a reduced alphabet.

Letters are hashed to a few symbols. Words that differ by one edit do so in
the reduced alphabet too, or not at all there. So for every word all
one-edit neighbours of its reduced form are generated, which are far fewer
than over the whole alphabet, and joined with the reduced forms of the
vocabulary. The words themselves then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.membership import member_bits, may_be_member
from talentgrid.llm.shingles import mix
from talentgrid.operators.checks import materialize_table

LETTER = "[A-Za-zÀ-ÿ]"
# Fewer symbols give fewer neighbours to look up, but more words that meet by chance.
SYMBOLS = 16
LEAST_LETTERS = 7
LEAST_COUNT = 2
# A frequent word is the form of a rare one next to it if it is this many times as frequent.
RATIO = 10
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def document_words(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """(doc_id, word) for every word of ``docs`` (doc_id, text) that has ``least_letters`` or more.

    Words are unbroken runs of letters, with A-Z in lower case. NULL texts have none.
    """
    word = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least_letters},}}+"), F.lit(0))).alias("word")
    return docs.select("doc_id", word).select("doc_id", _lower(F.col("word")).alias("word"))


def _lower(word: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    plain = F.octet_length(word) == F.length(word)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, capitals, capitals.lower()))


def _powers(count: int, base: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(max(count - 1, 0), base, np.uint64)))


class ReducedWords:
    """The reduced forms of some words, each written as a sum of symbol * base ** place modulo 2 ** 64."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self._symbol = letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
        begin = np.cumsum(self.length) - self.length
        self._owner = np.repeat(np.arange(len(words)), self.length)
        self._power = _powers(int(self.length.max(initial=0)) + 1, _BASE)[np.arange(len(letters)) - begin[self._owner]]
        terms = self._symbol * self._power
        running = np.cumsum(terms, dtype=np.uint64)
        before = running - terms
        self._before = before - before[begin[self._owner]]
        self.own = np.add.reduceat(terms, begin) if len(words) else terms
        self._after = self.own[self._owner] - self._before - terms

    def codes(self) -> np.ndarray:
        """A 64-bit code for every reduced word."""
        return mix(self.own)

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word number, code) of each reduced word and all that one edit makes of it, in parts."""
        every, base, symbols = np.arange(len(self.length)), np.uint64(_BASE), np.arange(1, SYMBOLS + 1, dtype=np.uint64)
        yield every, mix(self.own)
        yield self._owner, mix(self._before + self._after * np.uint64(_BASE_INVERSE))
        at_end = _powers(int(self.length.max(initial=0)) + 1, _BASE)[self.length]
        rest = self._symbol * self._power + self._after
        for symbol in symbols:
            other = self._symbol != symbol
            yield self._owner[other], mix(self._before + symbol * self._power + self._after)[other]
            yield self._owner, mix(self._before + symbol * self._power + rest * base)
            yield every, mix(self.own + symbol * at_end)


def _with_codes(vocabulary: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = ReducedWords(batch.column("word").to_pylist()).codes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], ["word", "n", "code"])

    return vocabulary.mapInArrow(add, "word string, n long, code long")


def _candidates(vocabulary: DataFrame) -> DataFrame:
    """(word, n, code): the codes of words that each word may be near to, its own included."""
    bits = member_bits(vocabulary.select("code").distinct())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, codes = [], []
            for owner, code in ReducedWords(batch.column("word").to_pylist()).neighbours():
                known = may_be_member(bits, code)
                owners.append(owner[known])
                codes.append(code[known])
            # Several edits can give the same reduced word.
            pairs = np.unique(np.stack([np.concatenate(owners).astype(np.uint64), np.concatenate(codes)]), axis=1)
            taken = batch.take(pa.array(pairs[0].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([taken.column("word"), taken.column("n"), pa.array(pairs[1].view(np.int64))],
                                             ["word", "n", "code"])

    return vocabulary.select("word", "n").mapInArrow(look_up, "word string, n long, code long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following the forms ends. Each pass doubles the steps taken."""
    steps = materialize_table(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root").isEmpty():
            return steps
        steps = materialize_table(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                                  "spelling_roots")


def group_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """Variants among all ``words`` (word, one row for each time it occurs; other columns are ignored).

    Takes words of ``least_letters`` or more that occur ``least_count`` times
    or more. Returns word, ``form`` (the most frequent word one insertion,
    deletion or replacement away, the first in code-point order of equally
    frequent ones, if it is at least ``ratio`` times as frequent, else NULL),
    ``root`` (where following the forms ends), ``n`` (times that it occurs),
    ``n_near`` (words one edit away) and ``form_n``. NULL words are left out.
    """
    counted = (words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") >= least_count))
    vocabulary = materialize_table(_with_codes(counted), "vocabulary")
    near = vocabulary.select("code", F.col("word").alias("near"), F.col("n").alias("near_n"))
    edits = F.levenshtein("word", "near", 1)
    best = F.min(F.when(F.col("edits") == 1, F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))))
    found = materialize_table(
        # Compressed words take far more memory than their file size tells, so they are not to be broadcast.
        _candidates(vocabulary).join(near.hint("merge"), "code").withColumn("edits", edits).filter("edits >= 0")
        .groupBy("word", "n").agg(F.count_if(F.col("edits") == 1).alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("best"))
        .select("word", "n", "n_near", "best.form", (-F.col("best.less")).alias("form_n")), "near_words")
    return (found.join(_roots(found.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
