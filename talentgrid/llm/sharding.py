"""Deal documents to shards of nearly equal size, keeping equal texts together.

Groups of equal texts are packed by best fit decreasing: the largest group
comes first, and each enters the shard whose remaining room is the tightest
that still holds it. Rooms are kept in a balanced tree. Groups that are small
against the whole are first joined into parcels by their hash, so the number
of pieces to pack has a bound, however many documents there are.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.operators.checks import materialize_table

# A group is packed by itself if it holds this part of all bytes or more; the others share as many parcels.
PARCELS = 4096
# Bytes that a document takes beside its text.
ROW_BYTES = 8


@dataclass
class Room:
    """A node of a treap: shards by remaining bytes; random priorities keep the tree balanced."""

    key: tuple[int, int]
    priority: float
    less: Room | None = None
    more: Room | None = None


def split(tree: Room | None, key: tuple[int, int]) -> tuple[Room | None, Room | None]:
    """The rooms below ``key`` and the others."""
    if tree is None:
        return None, None
    if tree.key < key:
        tree.more, rest = split(tree.more, key)
        return tree, rest
    rest, tree.less = split(tree.less, key)
    return rest, tree


def join(low: Room | None, high: Room | None) -> Room | None:
    """One tree of two, all of ``low`` being below ``high``."""
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.more = join(low.more, high)
        return low
    high.less = join(low, high.less)
    return high


def take_least(tree: Room) -> tuple[Room, Room | None]:
    """The smallest room, and the tree without it."""
    if tree.less is None:
        return tree, tree.more
    least, tree.less = take_least(tree.less)
    return least, tree


def best_fit(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Shard of each of ``sizes``, which come in descending order; None if more than ``most`` shards are needed.

    A piece larger than ``capacity`` gets a shard of its own.
    """
    rng, rooms, shards, opened = random.Random(0), None, [], 0
    for size in sizes:
        tight, fitting = split(rooms, (size, -1))
        if fitting is None:
            room, opened = Room((max(capacity, size), opened), rng.random()), opened + 1
            if most is not None and opened > most:
                return None
        else:
            room, fitting = take_least(fitting)
        left, shard = room.key[0] - size, room.key[1]
        shards.append(shard)
        below, above = split(join(tight, fitting), (left, shard))
        rooms = join(join(below, Room((left, shard), room.priority)), above)
    return shards


def even_fit(sizes: list[int], shards: int) -> list[int]:
    """Shard of each of ``sizes`` (descending) at the smallest capacity found that needs no more than ``shards``."""
    rest, free, largest = sum(sizes), shards, 0
    for size in sizes:
        largest = size
        if free == 1 or size * free <= rest:
            break
        # Larger than an even share of what is left: it fills a shard by itself.
        rest, free = rest - size, free - 1
    low = -(-rest // free)
    high, found = low + largest, best_fit(sizes, low + largest, shards)
    while high - low > low // 5000:
        middle = (low + high) // 2
        if (fit := best_fit(sizes, middle, shards)) is None:
            low = middle + 1
        else:
            high, found = middle, fit
    return found


def _text(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, text_hash) of ``docs``; ``size`` is in bytes with ROW_BYTES for the row."""
    return docs.select("doc_id", (F.octet_length(_text("text")) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(_text("text").cast("binary")).alias("text_crc32"), F.xxhash64(_text("text")).alias("text_hash"))


def plan_shards(measured: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Shard of every piece: (text_hash, parcel, shard), where one of the first two is NULL.

    Either ``shards`` are filled as evenly as groups allow, or as few shards
    as best fit needs are filled up to ``capacity`` bytes.
    """
    groups = materialize_table(measured.groupBy("text_hash").agg(F.sum("size").alias("size")), "text_groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    own = F.col("size") * PARCELS >= total
    pieces = (groups.groupBy(F.when(own, F.col("text_hash")).alias("text_hash"),
                             F.when(~own, _parcel()).alias("parcel"))
              .agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "text_hash", "parcel").collect())
    sizes = [p["size"] for p in pieces]
    found = best_fit(sizes, capacity) if shards is None else even_fit(sizes, shards)
    return measured.sparkSession.createDataFrame(
        [(p["text_hash"], p["parcel"], s) for p, s in zip(pieces, found, strict=True)],
        "text_hash long, parcel int, shard int")


def _parcel() -> Column:
    return F.pmod("text_hash", F.lit(PARCELS)).cast("int")


def _with_shard(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``shard``; the plan has at most 2 * PARCELS rows."""
    large = plan.filter("text_hash IS NOT NULL").select("text_hash", F.col("shard").alias("own_shard"))
    small = plan.filter("parcel IS NOT NULL").select("parcel", F.col("shard").alias("parcel_shard"))
    return (measured.withColumn("parcel", _parcel()).join(F.broadcast(large), "text_hash", "left")
            .join(F.broadcast(small), "parcel", "left")
            .withColumn("shard", F.coalesce("own_shard", "parcel_shard")).drop("own_shard", "parcel_shard", "parcel"))


def _with_slot(rows: DataFrame, name: str) -> DataFrame:
    """Number the rows of each ``shard`` from 0 in ``slot``, without a shuffle of the rows.

    Every task numbers its own rows; how many rows earlier tasks have is added afterwards.
    """
    added = "task long, place long"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            order = np.argsort(shard, kind="stable")
            count = np.bincount(shard, minlength=len(seen))
            seen = np.append(seen, np.zeros(len(count) - len(seen), np.int64))
            place = np.empty(len(shard), np.int64)
            place[order] = np.arange(len(shard)) + np.repeat(seen - (np.cumsum(count) - count), count)
            seen = seen + count
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(shard), task, np.int64)), pa.array(place)],
                                             [*batch.schema.names, "task", "place"])

    numbered = materialize_table(rows.mapInArrow(number, f"{fields}, {added}"), name)
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = numbered.groupBy("shard", "task").count()
    before = materialize_table(counts.select("shard", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")),
                               f"{name}_counts")
    return (numbered.join(before, ["shard", "task"]).withColumn("slot", F.col("before") + F.col("place"))
            .drop("task", "place", "before"))


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Shard and place in it of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, ``size`` (bytes of the text and ROW_BYTES), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (from 0 without gaps). Rows with equal
    texts are in one shard, so shards are as even as the largest groups
    allow. Give the number of ``shards``, or a ``capacity`` in bytes to use as
    few as fit. A NULL text counts as empty and repeated rows count each time;
    an empty table gives an empty result.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    measured = materialize_table(measure(docs), "measured_texts")
    dealt = _with_shard(measured, plan_shards(measured, shards, capacity))
    return _with_slot(dealt.drop("text_hash"), "dealt_texts").select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Write all columns of ``docs`` under ``path``, one folder ``shard=<number>`` for each shard; return them read back.

    Shards are those of :func:`shard_documents`; a column ``shard`` of ``docs`` is replaced.
    """
    plan = plan_shards(measure(docs), shards, capacity)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "shard"]).alias("row"),
                       F.xxhash64(_text("text")).alias("text_hash"))
    _with_shard(rows, plan).select("row.*", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.parquet(path)
