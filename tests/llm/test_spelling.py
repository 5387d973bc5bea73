"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from talentgrid.llm.spelling import ReducedWords, document_words, group_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 10 * counts[w]:
            form[w] = best
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return rows


def test_variants_match_all_pairs(spark):
    rng = random.Random(4)
    words = Counter({"abcdefgh": 2500, "abcdefg": 240, "abcdeg": 20, "abceg": 2, "xxxxxx": 30, "xxxxxy": 30, "xxxxx": 3,
                     "éclaires": 50, "eclaires": 5, "once": 1, "tiny": 90, "z" * 3000: 40, "z" * 2999: 4})
    for _ in range(150):
        words["".join(rng.choice("abé") for _ in range(rng.randrange(5, 8)))] += rng.choice([1, 3, 40])
    rows = [(w, i) for w, n in words.items() for i in range(n)] + [(None, 0)] * 3
    table = spark.createDataFrame(rows, "word string, n int").repartition(4)
    got = {tuple(r) for r in group_variants(table, least_letters=5).collect()}
    assert got == brute({w: n for w, n in words.items() if n >= 2 and len(w) >= 5})
    assert group_variants(table.limit(0)).count() == 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Éa ÀB-cd×e1f don't"), (2, None), (3, "12 ..")], "doc_id long, text string")
    assert [r.word for r in document_words(docs).collect()] == ["Éa", "Àb", "cd×e", "f", "don", "t"]
    assert [r.word for r in document_words(docs, least_letters=3).collect()] == ["cd×e", "don"]


def test_neighbours_are_complete():
    for word in ("abcab", "a", "zzzzzz"):
        own = ReducedWords([word, "other"])
        found = {int(c) for owner, codes in own.neighbours() for o, c in zip(owner, codes, strict=True) if o == 0}
        letters = "abcdefghijklmnop"
        edits = [word] + [word[:i] + word[i + 1:] for i in range(len(word)) if len(word) > 1]
        edits += [word[:i] + x + word[i + k:] for i in range(len(word) + 1) for k in (0, 1) for x in letters if i + k <= len(word)]
        assert {int(c) for c in ReducedWords(edits).codes()} <= found
