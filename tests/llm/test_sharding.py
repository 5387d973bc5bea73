"""Documents dealt to shards: even sizes, whole groups and gapless places."""

import random
import zlib
from collections import defaultdict

import pytest

from talentgrid.llm.sharding import best_fit, even_fit, shard_documents, write_shards

DOCS = "doc_id long, text string, shard string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up here, with missing, empty, very long and repeated ones and columns named like results."""
    rng = random.Random(2)
    rows = [(i, "é" * rng.randrange(400), "x", "y") for i in range(300)]
    rows += [(300, None, None, None), (301, "", "x", None), (302, "w " * 40_000, "x", "y"), (303, "same text", "x", "y")]
    rows += [(303, "same text", "x", "y")] * 5 + [(None, "same text", "x", "y")]
    return spark.createDataFrame(rows, DOCS).repartition(5).persist()


def brute_best_fit(sizes, capacity):
    left, found = [], []
    for size in sizes:
        fits = [(room, i) for i, room in enumerate(left) if room >= size]
        if not fits:
            left.append(max(capacity, size))
            fits = [(left[-1], len(left) - 1)]
        shard = min(fits)[1]
        left[shard] -= size
        found.append(shard)
    return found


def test_best_fit_matches_a_plain_search():
    rng = random.Random(1)
    for _ in range(60):
        sizes = sorted((rng.randrange(1, 60) for _ in range(rng.randrange(80))), reverse=True)
        assert best_fit(sizes, 50) == brute_best_fit(sizes, 50)
    assert best_fit([5, 5, 5], 5, most=2) is None and best_fit([], 5) == []


def test_even_fit_gives_large_groups_their_own_shard():
    found = even_fit([1000, 400] + [1] * 600, 5)
    load = defaultdict(int)
    for size, shard in zip([1000, 400] + [1] * 600, found, strict=True):
        load[shard] += size
    assert sorted(load.values()) == [200, 200, 200, 400, 1000]


def test_shards_keep_equal_texts_together(spark, docs):
    rows = shard_documents(docs, shards=6).collect()
    want = [(r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in docs.collect()]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.size, r.text_crc32)) for r in rows)
    slots, load, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert set(load) == set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    # The very long text fills a shard; the others share the rest.
    small = sorted(load.values())[:-1]
    assert max(small) - min(small) < 0.02 * max(small)


def test_shards_of_a_capacity(spark, docs):
    load = defaultdict(int)
    for r in shard_documents(docs, capacity=20_000).collect():
        load[r.shard] += r.size
    small = [n for n in load.values() if n < 80_000]
    assert max(small) <= 20_000 and len(small) == -(-sum(small) // 20_000)
    with pytest.raises(ValueError):
        shard_documents(docs)


def test_written_shards_hold_every_row(spark, docs, tmp_path):
    written = write_shards(docs, str(tmp_path / "shards"), shards=3)
    key = ["doc_id", "text", "size"]
    assert sorted(map(str, written.select(key).collect())) == sorted(map(str, docs.select(key).collect()))
    assert {r.shard for r in written.select("shard").distinct().collect()} == {0, 1, 2}


def test_no_documents(spark):
    assert shard_documents(spark.createDataFrame([], DOCS), shards=4).count() == 0
