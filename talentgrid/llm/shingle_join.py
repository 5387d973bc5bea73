"""Group near-duplicate documents by a prefix-tree join on their word n-grams.

The n-grams of all documents have one global order, common ones last. Two
similar sets must share an n-gram among the first few of both, so documents
only meet if they do. Where they meet, the ordered sets form a prefix tree:
sets that agree so far share a node, the overlap of two nodes is counted once
for all sets below them, and a pair of subtrees is left as soon as the n-grams
that remain can no longer make any two of their sets similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from talentgrid.llm.batches import chunks, text_bytes
from talentgrid.llm.components import connected_components, smallest_linked
from talentgrid.llm.membership import may_be_member, member_bits
from talentgrid.llm.shingles import set_digest, shingle_sets
from talentgrid.operators.checks import materialize_table

# Common n-grams that the global order puts last. Any order gives the same links; this one keeps
# passages that many documents share out of the first n-grams. Its size is bounded: 4 MB.
COMMON = 1 << 18
# N-grams among which a task looks for repeated ones.
COUNTED_TOGETHER = 1_000_000
# Similar sets share at least one n-gram more among their first ones for every SPARE that a set has.
SPARE = 25
# Sets that are joined in one tree; larger groups are cut into blocks.
BLOCK = 1024
# Sets that stand for the linked ones of a large group when its blocks are first compared.
REPRESENTATIVES = 8


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """A row (doc_id, n, vertex) per document, and rows (token, times) for n-grams that repeat within a task."""

    def common(sets: list[np.ndarray]) -> pa.RecordBatch:
        token, times = np.unique(np.concatenate(sets), return_counts=True)
        token, times = token[times > 1].view(np.int64), times[times > 1]
        nothing = pa.nulls(len(token), pa.int64())
        return pa.RecordBatch.from_arrays([nothing, nothing, nothing, pa.array(token), pa.array(times)],
                                          ["doc_id", "n", "vertex", "token", "times"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, np.ndarray] = {}
        size = 0
        for batch in chunks(batches):
            sets = shingle_sets(text_bytes(batch.column("text")), words)
            vertex = [set_digest(s) if len(s) else None for s in sets]
            nothing = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(vertex, pa.int64()),
                 nothing, nothing], ["doc_id", "n", "vertex", "token", "times"])
            for v, s in zip(vertex, sets, strict=True):
                if v is not None and v not in waiting:
                    waiting[v] = s
                    size += len(s)
            if size > COUNTED_TOGETHER:
                yield common(list(waiting.values()))
                waiting, size = {}, 0
        if waiting:
            yield common(list(waiting.values()))

    return docs.mapInArrow(describe, "doc_id long, n long, vertex long, token long, times long")


def first_tokens(tokens: np.ndarray, common: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """The first n-grams of a sorted set in the global order.

    Of two similar sets, all but what may differ is shared. So they share one
    of the first n-grams if one more than may differ is taken, and another for
    every further one. Here 1 + n // SPARE are sure to be shared, for the
    smaller n. ``common`` holds the common n-grams, sorted, and ``rank`` their places at the end of the order.
    """
    count = len(tokens) + (-percent * len(tokens)) // 100 + 1 + len(tokens) // SPARE
    if not len(common):
        return tokens[:count]
    at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
    is_common = common[at] == tokens
    rare = tokens[~is_common]
    if len(rare) >= count:
        return rare[:count]
    last = tokens[is_common][np.argsort(rank[at[is_common]])]
    return np.concatenate([rare, last])[:count]


def pack_set(tokens: np.ndarray) -> bytes:
    """A sorted set with all highest bytes first, then all second ones: these repeat and compress well."""
    return tokens.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(columns.T).view(">u8").ravel().astype(np.uint64)


def _pairs_of_children(u: np.ndarray, v: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """For pairs (u, v) of nodes with children ``begin`` to ``end``: pair numbers and all pairs of their children."""
    wide, high = end[v] - begin[v], end[u] - begin[u]
    pair = np.repeat(np.arange(len(u)), wide * high)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
    a, b = begin[u[pair]] + place // wide[pair], begin[v[pair]] + place % wide[pair]
    once = a <= b
    return pair[once], a[once], b[once]


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``sets`` with 100 * intersection >= percent * union, by a prefix tree.

    Only n-grams of two sets or more are stored. A level of the tree is a range
    of the global order, and a set's n-grams in it are bits of a few 64-bit words.
    """
    count = len(sets)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), size)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    column = (np.cumsum(times > 1) - 1)[token[shared]]
    owner = owner[shared]
    levels = count.bit_length()
    width = max(1, -(-int((times > 1).sum()) // (64 * levels)))
    bits = np.zeros((count, levels * width), np.uint64)
    np.bitwise_or.at(bits, (owner, column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    bits = bits.reshape(count, levels, width)

    same = np.stack([np.unique(bits[:, k], axis=0, return_inverse=True)[1].ravel() for k in range(levels)])
    order = np.lexsort(same[::-1])
    bits, same, size = bits[order], same[:, order], size[order]
    left = np.bitwise_count(bits).sum(axis=2, dtype=np.int64)
    left = left.sum(axis=1, keepdims=True) - np.cumsum(left, axis=1)

    # Nodes of a level are ranges of the sorted sets; ``u`` and ``v`` are pairs of nodes with their overlap.
    starts, differs = np.zeros(1, np.int64), np.zeros(count, bool)
    differs[0] = True
    u = v = overlap = np.zeros(1, np.int64)
    for k in range(levels):
        differs[1:] |= same[k, 1:] != same[k, :-1]
        own = np.flatnonzero(differs)
        begin = np.searchsorted(own, starts)
        pair, u, v = _pairs_of_children(u, v, begin, np.append(begin[1:], len(own)))
        overlap = overlap[pair]
        for w in range(width):
            word = bits[own, k, w]
            overlap = overlap + np.bitwise_count(word[u] & word[v])
        most_left, least_size = np.maximum.reduceat(left[:, k], own), np.minimum.reduceat(size, own)
        alive = ((100 + percent) * (overlap + np.minimum(most_left[u], most_left[v]))
                 >= percent * (least_size[u] + least_size[v]))
        u, v, overlap, starts = u[alive], v[alive], overlap[alive], own
    pair, a, b = _pairs_of_children(u, v, starts, np.append(starts[1:], count))
    linked = (a < b) & ((100 + percent) * overlap[pair] >= percent * (size[a] + size[b]))
    return order[a[linked]], order[b[linked]]


def _groups(docs: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows (vertex, leader): any two similar sets have a leader in common.

    Sets with one of their first n-grams in common are grouped under the
    smallest set that has it. A set stays only if it shares as many n-grams as
    a similar one would make sure, and if another set of the group has a size
    at which the two could be similar.
    """
    top = (described.filter("token IS NOT NULL").groupBy("token").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "token").limit(COMMON).select("token").toPandas()["token"].to_numpy(np.int64))
    by_value = np.argsort(top.view(np.uint64))
    common, rank = top.view(np.uint64)[by_value], -by_value

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in chunks(batches):
            rows = {}
            for tokens in shingle_sets(text_bytes(batch.column("text")), words):
                if len(tokens) and (vertex := set_digest(tokens)) not in seen:
                    seen.add(vertex)
                    rows[vertex] = len(tokens), first_tokens(tokens, common, rank, percent).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.keys(), pa.int64()), pa.array([n for n, _ in rows.values()], pa.int64()),
                 pa.array([t for _, t in rows.values()], pa.list_(pa.int64()))], ["vertex", "n", "tokens"])

    firsts_table = materialize_table(docs.mapInArrow(firsts, "vertex long, n long, tokens array<long>"), "first_ngrams")
    # Sizes of similar sets are in the same class or in neighbouring ones.
    size_class = F.floor(F.log("n") / (1.001 * math.log(100 / percent)))
    least = F.expr(f"1 + n * {percent} div {100 * SPARE}")
    tokens = firsts_table.select("vertex", size_class.alias("size"), least.alias("least"), F.explode("tokens").alias("token"))
    leaders = (tokens.groupBy("token").agg(F.min("vertex").alias("leader"), F.max("vertex").alias("other"))
               .filter("leader < other").select("token", "leader"))
    members = materialize_table(tokens.join(leaders, "token").groupBy("vertex", "size", "least", "leader")
                                .agg(F.count("*").alias("shared")), "ngram_groups")
    # Groups in which a set shares least go as long as fewer than half of the n-grams that it is sure to share
    # with a similar set are lost; so the two keep a group in common.
    by_use = Window.partitionBy("vertex").orderBy("shared", "leader")
    members = materialize_table(
        members.withColumns({"upto": F.sum("shared").over(by_use),
                             "all": F.sum("shared").over(Window.partitionBy("vertex"))})
        .filter("all >= least AND 2 * upto >= least").select("vertex", "size", "leader"), "ngram_groups")
    alone = (members.groupBy("leader", "size").agg(F.min("vertex").alias("low"), F.max("vertex").alias("high"))
             .withColumn("size", F.explode(F.array(F.col("size") - 1, F.col("size"), F.col("size") + 1)))
             .groupBy("leader", "size").agg(F.min("low").alias("low"), F.max("high").alias("high"))
             .filter("low = high").select("leader", "size"))
    return materialize_table(members.join(alone, ["leader", "size"], "left_anti").select("vertex", "leader"),
                             "ngram_groups")


def _links(docs: DataFrame, meetings: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) between the sets of each meeting; they connect the same ones as all links do.

    ``meetings`` has rows (vertex, leader, i, j); those that agree in all but the vertex are one meeting.
    """
    meetings = materialize_table(meetings, "ngram_meetings")
    wanted = meetings.select("vertex").distinct()
    needed_bits = member_bits(wanted)

    def is_needed(vertex: int) -> bool:
        return bool(may_be_member(needed_bits, np.array([vertex]).view(np.uint64))[0])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in chunks(batches):
            rows = {}
            for tokens in shingle_sets(text_bytes(batch.column("text")), words):
                if len(tokens) and (vertex := set_digest(tokens)) not in seen and is_needed(vertex):
                    seen.add(vertex)
                    rows[vertex] = pack_set(tokens)
            yield pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.int64()), pa.array(rows.values(), pa.binary())],
                                             ["vertex", "tokens"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, {}

        def edges() -> Iterator[pa.RecordBatch]:
            if len(group) > 1:
                vertex = np.array(sorted(group))
                a, b = similar_pairs([unpack_set(group[v]) for v in vertex.tolist()], percent)
                root = smallest_linked(vertex, a, b)
                linked = root != np.arange(len(vertex))
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(vertex[linked]), pa.array(vertex[root[linked]])],
                                                     ["a", "b"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("leader", "i", "j", "vertex", "tokens")]
            for *own, vertex, tokens in zip(*columns, strict=True):
                if own != key:
                    yield from edges()
                    key, group = own, {}
                group[vertex] = tokens
        yield from edges()

    needed = docs.mapInArrow(sets, "vertex long, tokens binary").join(wanted, "vertex", "left_semi")
    # Copies of a text in several tasks give the same set; one of each is kept.
    one = Window.partitionBy("vertex").orderBy("vertex")
    needed = needed.withColumn("n", F.row_number().over(one)).filter("n = 1").drop("n")
    return (needed.join(meetings, "vertex").repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")
            .mapInArrow(compare, "a long, b long"))


def _blocks(groups: DataFrame, key: str = "vertex") -> DataFrame:
    """``groups`` (vertex, leader) with a column ``block``: each has some BLOCK sets, those of one ``key`` together."""
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return groups.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")))


def _still_apart(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """(vertex, leader, root) of the groups whose sets are not all connected yet."""
    rooted = (groups.join(roots, "vertex", "left").withColumn("root", F.coalesce("root", "vertex"))
              .select("vertex", "leader", "root"))
    apart = (rooted.groupBy("leader").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .filter("low < high").select("leader"))
    return materialize_table(rooted.join(apart, "leader", "left_semi"), "groups_apart")


def _block_pairs(apart: DataFrame) -> DataFrame:
    """Meetings (vertex, leader, i, j) of all blocks of a group but those whose sets are all connected already.

    Connected sets that fill a block have blocks of their own; the others share some.
    """
    sizes = apart.groupBy("leader", "root").agg(F.count("*").alias("sets")).withColumn("fills", F.col("sets") >= BLOCK)
    own = F.xxhash64("root", F.pmod(F.xxhash64("vertex"), F.ceil(F.col("sets") / BLOCK)))
    columns = ["vertex", "leader", "root", "block"]
    sized = apart.join(sizes, ["leader", "root"])
    blocks = materialize_table(
        sized.filter("fills").withColumn("block", own).select(*columns)
        .unionByName(_blocks(sized.filter("NOT fills"), "root").select(*columns)), "group_blocks")
    spans = blocks.groupBy("leader", "block").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    i, j = spans.alias("i"), spans.alias("j")
    pairs = (i.join(j, F.expr("i.leader = j.leader AND i.block <= j.block"))
             .filter("least(i.low, j.low) < greatest(i.high, j.high)")
             .select("i.leader", F.col("i.block").alias("i"), F.col("j.block").alias("j")))
    sides = pairs.withColumn("block", F.explode(F.array_distinct(F.array("i", "j"))))
    return blocks.join(sides, ["leader", "block"]).select("vertex", "leader", "i", "j")


def _connected(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """(vertex, root) of all sets that have a link: the smallest set that links lead to.

    Small groups are compared as a whole. A large one is cut into blocks that
    are compared each by itself, then a few sets of each connected part stand
    for it. That connects copies of one text, however many there are, by work
    in proportion to them. Only parts that are still apart are then compared in full.
    """
    def within(blocks: DataFrame) -> DataFrame:
        return blocks.select("vertex", "leader", F.col("block").alias("i"), F.col("block").alias("j"))

    def extended(roots: DataFrame, meetings: DataFrame) -> DataFrame:
        known = roots.select(F.col("vertex").alias("a"), F.col("root").alias("b"))
        return connected_components(known.unionByName(_links(docs, meetings, words, percent)))

    blocks = _blocks(groups)
    roots = connected_components(_links(docs, within(blocks), words, percent))
    apart = _still_apart(blocks.filter("blocks > 1").select("vertex", "leader"), roots)
    if apart.isEmpty():
        return roots
    some = (apart.groupBy("leader", "root", F.pmod(F.xxhash64("vertex"), F.lit(REPRESENTATIVES)))
            .agg(F.min("vertex").alias("vertex")).select("vertex", "leader"))
    roots = extended(roots, within(_blocks(some)))
    apart = _still_apart(apart.select("vertex", "leader"), roots)
    return roots if apart.isEmpty() else extended(roots, _block_pairs(apart))


def _members(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A row (doc_id, n, vertex, root) per document; near duplicates have the same root, those without words none."""
    docs = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    described = materialize_table(_describe(docs, words), "ngram_sets")
    texts = docs.select("text")
    roots = _connected(texts, _groups(texts, described, words, percent), words, percent)
    own = (described.filter("n IS NOT NULL").select("doc_id", "n", "vertex").join(roots, "vertex", "left")
           .withColumn("root", F.coalesce("root", "vertex")))
    return materialize_table(own, "ngram_roots")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of ``words``-word n-grams are similar.

    Two documents are linked if 100 * intersection >= ``percent`` * union.
    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id,
    n_shingles (size of its set) and component_id, the smallest doc_id that
    links lead to. Documents without words are linked with nothing and are
    their own component. Equal sets are compared once, however many documents
    have them. Repeated rows stay repeated.
    """
    own = _members(docs, words, percent)
    firsts = own.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first"))
    return own.join(firsts, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def _with_vertex(docs: DataFrame, words: int) -> DataFrame:
    """(row, doc_id, text, vertex) of ``docs``: all columns as one, and the digest of the n-gram set."""
    docs = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            vertex = [set_digest(s) if len(s) else None for s in shingle_sets(text_bytes(batch.column("text")), words)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vertex, pa.int64())],
                                             [*batch.schema.names, "vertex"])

    return docs.mapInArrow(digests, StructType([*docs.schema, StructField("vertex", LongType())]))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, left of each component of near duplicates.

    All columns are kept. Repeated rows of one document are reduced to one;
    different texts under one doc_id are judged each by itself. Rows without
    a doc_id stay.
    """
    found = _members(docs, words, percent).filter("doc_id IS NOT NULL")
    firsts = found.filter("root IS NOT NULL").groupBy("root").agg(F.min(F.struct("doc_id", "vertex")).alias("first"))
    # Written first, so that Spark knows how small they are before it decides to shuffle the texts.
    others = materialize_table(found.join(firsts, "root").filter(F.struct("doc_id", "vertex") != F.col("first"))
                               .select("doc_id", "vertex").distinct(), "near_copies")
    repeated = materialize_table(found.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated_ids")
    single = docs.join(others.select("doc_id"), "doc_id", "left_anti").join(repeated, "doc_id", "left_anti")
    several = (_with_vertex(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns), words)
               .join(others, ["doc_id", "vertex"], "left_anti")
               .withColumn("wordless", F.when(F.col("vertex").isNull(), F.col("text")))
               .dropDuplicates(["doc_id", "vertex", "wordless"]))
    return single.select(*docs.columns).unionByName(several.select("row.*"))
