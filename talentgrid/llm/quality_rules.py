"""Filter documents by rules that are ordered by what they reject for their cost.

A sample of documents tells how long each rule takes and how much it rejects.
Rules then run in the order that rejects most per second, and a document is
done with at the first rule that it breaks.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from talentgrid.llm.batches import chunks, text_bytes, text_parts

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"
_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_SMALL = bytes(b for b in range(256) if not 97 <= b <= 122)
_NO_START = bytes(range(128, 192))


class TextFacts:
    """Statistics of one text (UTF-8), each computed when it is first asked for."""

    def __init__(self, text: bytes | None):
        self.text = text or b""
        self._known: dict[str, int] = {}

    def __getattr__(self, name: str) -> int:
        if name.startswith("_"):
            raise AttributeError(name)
        value = self.__dict__[name] = getattr(self, f"_count_{name}")()
        return value

    def _count_words(self) -> list[bytes]:
        return self.text.split()

    def _count_n_words(self) -> int:
        return len(self.words)

    def _count_word_chars(self) -> int:
        return len(self.text.translate(None, SPACE + _NO_START))

    def _count_n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    def _count_n_dup_lines(self) -> int:
        lines = [line for line in self.text.split(b"\n") if line.strip(SPACE)]
        return len(lines) - len(set(lines))

    def _count_n_repeat_words(self) -> int:
        """Words in windows of three words that occur twice or more, the first time included."""
        if self.n_words < 4:
            return 0
        number: dict[bytes, int] = {}
        words = np.array([number.setdefault(w, len(number)) for w in self.words], np.int32)
        windows = np.stack([words[2:], words[1:-1], words[:-2]])
        order = np.lexsort(windows)
        same = (windows[:, order[1:]] == windows[:, order[:-1]]).all(axis=0)
        repeated = np.zeros(len(order), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:shift + len(repeated)] |= repeated
        return int(covered.sum())

    def _count_n_letters(self) -> int:
        """Characters other than ASCII marks, digits and white space."""
        return len(self.text.translate(None, _NOT_LETTERS + _NO_START))

    def _count_n_capitals(self) -> int:
        return len(self.text.translate(None, _NOT_CAPITALS))

    def _count_n_small(self) -> int:
        return len(self.text.translate(None, _NOT_SMALL))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextFacts], bool]


BASE_RULES = (
    Rule("short", lambda t: t.n_words < 50),
    Rule("repetitive", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
OTHER_RULES = (
    Rule("symbols", lambda t: 4 * t.n_symbols > t.n_words),
    Rule("same_lines", lambda t: 3 * t.n_dup_lines > 1 + t.text.count(b"\n")),
    Rule("few_letters", lambda t: 2 * t.n_letters < t.word_chars),
    Rule("capitals", lambda t: t.n_capitals > t.n_small),
    Rule("long_words", lambda t: t.word_chars > 25 * t.n_words),
)
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Documents on which cost and selectivity of the rules are measured.
SAMPLE_ROWS = 500


def order_rules(sample: DataFrame, rules: tuple[Rule, ...]) -> list[Rule]:
    """``rules`` by the share of ``sample`` (text) that each rejects for every second it takes.

    The sample is measured in a task; only a count and a time for each rule reach the driver.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = text_bytes(batch.column("text"))
            rejected, seconds = [], []
            for rule in rules:
                facts = [TextFacts(t) for t in texts]
                start = time.perf_counter()
                rejected.append(sum(rule.rejects(f) for f in facts))
                seconds.append(time.perf_counter() - start)
            yield pa.RecordBatch.from_arrays([pa.array([r.name for r in rules]), pa.array(rejected, pa.int64()),
                                              pa.array(seconds)], ["rule", "rejected", "seconds"])

    found = sample.mapInArrow(measure, "rule string, rejected long, seconds double").groupBy("rule").sum().collect()
    worth = {name: rejected / (seconds + 1e-9) for name, rejected, seconds in found}
    return sorted(rules, key=lambda r: -worth.get(r.name, 0.0))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + OTHER_RULES,
                statistics: tuple[str, ...] = STATISTICS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (names of rules) to ``docs``, and the ``statistics`` asked for.

    Needs a column ``text``; columns of the added names are replaced. A
    document is rejected by the first rule it breaks in the order that a
    sample of ``sample_rows`` documents suggests; the order changes the time
    taken and which rule is named, never which documents are kept. A NULL text
    counts as empty. An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c not in {"kept", "rejected_by", *statistics}]
    ordered = order_rules(docs.select("text").limit(sample_rows), rules)
    added = [*((name, pa.int64()) for name in statistics), ("kept", pa.bool_()), ("rejected_by", pa.string())]

    # Only texts go to Python and only verdicts come back; all other columns stay in the JVM.
    @F.arrow_udf(StructType([*(StructField(name, LongType()) for name in statistics),
                             StructField("kept", BooleanType()), StructField("rejected_by", StringType())]))
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_parts(texts):
            for facts in map(TextFacts, part):
                broken = next((r.name for r in ordered if r.rejects(facts)), None)
                rows.append((*(getattr(facts, name) for name in statistics), broken is None, broken))
        values = zip(*rows, strict=True) if rows else [[]] * len(added)
        return pa.StructArray.from_arrays([pa.array(v, kind) for v, (_, kind) in zip(values, added, strict=True)],
                                          [name for name, _ in added])

    verdict = "judged by the rules"
    return (docs.select(*columns, judge(F.col("text").cast("string")).alias(verdict))
            .select(*columns, *[F.col(f"`{verdict}`.{name}").alias(name) for name, _ in added]))
