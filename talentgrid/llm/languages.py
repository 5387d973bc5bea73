"""Identify languages of documents that may mix several.

Every language has a distribution over groups of three letters. Expectation
maximisation finds the proportions of languages under which a document is most
likely, and a language only counts if it makes the document likelier by more
than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.batches import chunks, text_bytes
from talentgrid.llm.splits import is_held_out

# Groups of three bytes are hashed to 2 ** GRAM_BITS numbers.
GRAM_BITS = 14
# Cost of one more language, in units of the logarithm of the number of groups.
PENALTY = 3.0
UNKNOWN = "und"
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letter_groups(text: bytes) -> np.ndarray:
    """Hashed groups of three bytes of the lower-case words, each word between spaces."""
    plain = b" " + b" ".join(text.translate(_LETTERS).split()) + b" "
    b = np.frombuffer(plain, np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode("utf-8", "replace")))


def proportions(counts: np.ndarray, likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Most likely proportions of the languages (columns of ``likelihood``), and the log likelihood."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    total = counts.sum()
    for _ in range(50 if len(share) > 1 else 0):
        each = likelihood * share
        new = (counts / each.sum(axis=1)) @ each / total
        moved = np.abs(new - share).max()
        share = new
        if moved < 1e-3:
            break
    return share, float(counts @ np.log(likelihood @ share))


def choose_languages(groups: np.ndarray, likelihood: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the languages that a document is written in, most used first, and their proportions."""
    seen, counts = np.unique(groups, return_counts=True)
    like = likelihood[seen]
    share, _ = proportions(counts, like)
    order = np.argsort(-share, kind="stable")
    best, chosen = -np.inf, (order[:1], np.ones(1))
    for size in range(1, len(order) + 1):
        own, fit = proportions(counts, like[:, order[:size]])
        fit -= PENALTY * size * np.log(len(groups) + 1)
        if fit <= best:
            break
        best, by_use = fit, np.argsort(-own, kind="stable")
        chosen = order[:size][by_use], own[by_use]
    return chosen


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in ``docs`` (lang, text) and the likelihood of each letter group in them.

    Counts the groups of all rows; what reaches the driver is one count per
    language and group number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in chunks(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text")), strict=True):
                own = seen.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
                own += np.bincount(letter_groups(text), minlength=1 << GRAM_BITS)
        if seen:
            yield pa.RecordBatch.from_pydict({"lang": list(seen), "n": list(seen.values())})

    counts = (docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
              .mapInArrow(count, "lang string, n array<long>").select("lang", F.posexplode("n"))
              .filter("col > 0").groupBy("lang", "pos").agg(F.sum("col").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((1 << GRAM_BITS, len(names)), 0.5)
    table[counts["pos"].to_numpy(int), [names.index(x) for x in counts["lang"]]] += counts["n"].to_numpy(float)
    return names, table / table.sum(axis=0)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the languages of ``docs`` (doc_id, text, lang; other columns are ignored).

    Learns from the texts and languages of documents that are not held out.
    Returns doc_id, held_out, lang_pred (the language most used, ``und`` for
    texts without a letter or if nothing could be learnt), score (its share of
    the text, 0 for ``und``) and languages (all that were found, most used
    first). Rows without a language are not learnt from; repeated rows count
    each time.
    """
    names, likelihood = fit_languages(docs.filter(~is_held_out(F.col("doc_id"))))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = []
            for text in text_bytes(batch.column("text")):
                if names and has_letter(text):
                    which, share = choose_languages(letter_groups(text), likelihood)
                    found.append((names[which[0]], min(1.0, float(share[0])), [names[i] for i in which]))
                else:
                    found.append((UNKNOWN, 0.0, []))
            lang, score, several = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(several, pa.list_(pa.string()))], ["doc_id", "lang_pred", "score", "languages"])

    return (docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, languages array<string>")
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages"))
