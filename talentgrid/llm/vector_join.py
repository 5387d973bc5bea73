"""Link near-duplicate embeddings by an epsilon grid order join.

Vectors are sorted by the grid cells that they fall into along the leading
principal axes; cells are as wide as the largest distance of a link. The
sorted sequence is cut into blocks. Blocks that lie further apart than that
distance are never compared, and those that are near are halved again and
again, leaving out halves that are too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.components import connected_components, smallest_linked
from talentgrid.operators.checks import materialize_table

AXES = 4
# Vectors in a block, and in the smallest part of one that is compared as a whole.
BLOCK, PART = 2048, 256
# Neighbouring blocks that travel together: a task compares the blocks of two tiles.
TILE = 8


def _table(column: pa.Array, size: int = 0) -> np.ndarray:
    """Vectors as rows of equal length, that of the longest or ``size``, filled up with zeros."""
    rows = column.to_pylist()
    table = np.zeros((len(rows), max(map(len, rows), default=0) if size == 0 else size), np.float32)
    for i, row in enumerate(rows):
        table[i, :len(row)] = row
    return table


def _units(table: np.ndarray) -> np.ndarray:
    """The rows in double precision, scaled to length 1."""
    # Scaled by the largest number first, so that squares of very small or large ones stay finite.
    table = table.astype(np.float64)
    table /= np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _unit_rows(column: pa.Array) -> np.ndarray:
    return _units(_table(column))


def principal_axes(vectors: DataFrame, size: int, axes: int) -> np.ndarray:
    """The ``axes`` directions (columns) along which the unit vectors spread most, over all rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                x = np.zeros((batch.num_rows, size + 1))
                unit = _unit_rows(batch.column("embedding"))
                x[:, 0], x[:, 1:unit.shape[1] + 1] = 1, unit
                total += x.T @ x
        yield pa.RecordBatch.from_pydict({"m": [total.ravel()]})

    table = (vectors.select("embedding").mapInArrow(sums, "m array<double>").select(F.posexplode("m"))
             .groupBy("pos").agg(F.sum("col").alias("m")).toPandas().sort_values("pos")["m"].to_numpy())
    m = table.reshape(size + 1, size + 1)
    mean = m[0, 1:] / m[0, 0]
    return np.linalg.eigh(m[1:, 1:] / m[0, 0] - np.outer(mean, mean))[1][:, ::-1][:, :axes]


def _gap(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> float:
    """Squared distance of two boxes."""
    return float((np.maximum(0, np.maximum(other_low - high, low - other_high)) ** 2).sum())


def near_intervals(a: np.ndarray, b: np.ndarray, reach: float, same: bool) -> Iterator[tuple[slice, slice]]:
    """Pairs of parts of the sequences ``a`` and ``b`` (rows of coordinates) that are not provably distant."""
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        if same and j_end <= i:
            continue
        own, other = a[i:i_end], b[j:j_end]
        if _gap(own.min(axis=0), own.max(axis=0), other.min(axis=0), other.max(axis=0)) > reach ** 2:
            continue
        if i_end - i <= PART and j_end - j <= PART:
            yield slice(i, i_end), slice(j, j_end)
            continue
        rows = [(i, i_end)] if i_end - i <= PART else [(i, (i + i_end) // 2), ((i + i_end) // 2, i_end)]
        columns = [(j, j_end)] if j_end - j <= PART else [(j, (j + j_end) // 2), ((j + j_end) // 2, j_end)]
        todo += [(*r, *c) for r in rows for c in columns]


def _blocks(vectors: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """The vectors in grid order, cut into blocks with the box that holds each along ``axes``."""
    cells = [f"cell{k}" for k in range(axes.shape[1])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit_rows(batch.column("embedding"))
            cell = np.floor(unit @ axes[:unit.shape[1]] / reach).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cell.T)], [*batch.schema.names, *cells])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []

        def block(rows: pa.Table) -> pa.RecordBatch:
            nonlocal number
            number += 1
            table = _table(rows.column("embedding"), len(axes))
            spot = _units(table) @ axes
            return pa.RecordBatch.from_pydict({
                "block": [number], "low": [spot.min(axis=0)], "high": [spot.max(axis=0)],
                "vertices": [rows.column("vertex").to_pylist()], "copies": [rows.column("copies").to_pylist()],
                "vectors": pa.array([table.tobytes()], pa.binary())})

        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= BLOCK:
                rows = pa.Table.from_batches(waiting)
                yield block(rows.slice(0, BLOCK))
                waiting = rows.slice(BLOCK).to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    schema = "vertex long, copies long, embedding array<float>, " + ", ".join(f"{c} long" for c in cells)
    return (vectors.select("vertex", "copies", "embedding").mapInArrow(place, schema)
            .repartitionByRange(*cells).sortWithinPartitions(*cells)
            .mapInArrow(cut, "block long, low array<double>, high array<double>, vertices array<long>, "
                             "copies array<long>, vectors binary"))


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b) of blocks whose boxes are within ``reach``; they share a cell of the first axis or are next to it."""
    box = blocks.select("block", "low", "high")

    def spread(more: int) -> DataFrame:
        first, last = (F.floor(F.col(c)[0] / reach) for c in ("low", "high"))
        return box.withColumn("cell", F.explode(F.sequence(first - more, last + more)))

    x, y = spread(0).alias("x"), spread(1).alias("y")
    apart = F.expr("aggregate(transform(x.low, (v, k) -> greatest(0D, y.low[k] - x.high[k], v - y.high[k])), 0D, "
                   "(s, g) -> s + g * g)")
    return (x.join(y, F.expr("x.cell = y.cell AND x.block <= y.block")).filter(apart <= reach ** 2)
            .select(F.col("x.block").alias("a"), F.col("y.block").alias("b")).distinct())


class _Block:
    """A block as a task compares it."""

    def __init__(self, vertices: list[int], copies: list[int], vectors: bytes, axes: np.ndarray):
        self.vertices, self.copies = np.array(vertices), np.array(copies)
        self.unit = _units(np.frombuffer(vectors, np.float32).reshape(-1, len(axes)))
        self.spot = self.unit @ axes


def _linked(own: _Block, other: _Block, reach: float, cosine: float) -> pa.RecordBatch | None:
    """Rows (vertex, links, root) of the vectors with a link between the two blocks, or within one."""
    same = own is other
    vertex, copies = own.vertices, own.copies
    if not same:
        vertex, copies = np.concatenate([vertex, other.vertices]), np.concatenate([copies, other.copies])
    shift = 0 if same else len(own.vertices)
    links, found = np.zeros(len(vertex), np.int64), []
    for i, j in near_intervals(own.spot, other.spot, reach, same):
        near_x, near_y = np.nonzero(own.unit[i] @ other.unit[j].T >= cosine)
        near_x, near_y = near_x + i.start, near_y + j.start + shift
        if same:
            near_x, near_y = near_x[near_x < near_y], near_y[near_x < near_y]
        if not len(near_x):
            continue
        links += np.bincount(near_x, copies[near_y], len(vertex)).astype(np.int64)
        links += np.bincount(near_y, copies[near_x], len(vertex)).astype(np.int64)
        root = smallest_linked(vertex, near_x, near_y)
        found.append(np.flatnonzero(root != np.arange(len(vertex))))
        found.append(root[found[-1]])
    if not found:
        return None
    root = smallest_linked(vertex, np.concatenate(found[::2]), np.concatenate(found[1::2]))
    return pa.RecordBatch.from_arrays([pa.array(c[links > 0]) for c in (vertex, links, vertex[root])],
                                      ["vertex", "links", "root"])


def _links(blocks: DataFrame, pairs: DataFrame, axes: np.ndarray, reach: float, cosine: float) -> DataFrame:
    """Rows (vertex, links, root): links found in one pair of blocks, and a smaller vertex that they lead to.

    Blocks travel in tiles of neighbours, so each is sent once for every tile
    near its own and not for every block. A task holds the blocks of two tiles at most.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, held = None, {}

        def links() -> Iterator[pa.RecordBatch]:
            for a in held:
                for b in held:
                    if a <= b and (a // TILE, b // TILE) == tiles:
                        rows = _linked(held[a], held[b], reach, cosine)
                        if rows is not None:
                            yield rows

        for batch in batches:
            for row in range(batch.num_rows):
                tile_a, tile_b, block, *content = (c[row].as_py() for c in batch.columns)
                if (tile_a, tile_b) != tiles:
                    yield from links()
                    tiles, held = (tile_a, tile_b), {}
                held[block] = _Block(*content, axes)
        yield from links()

    tiles = [F.expr(f"{side} div {TILE}").alias(f"tile_{side}") for side in ("a", "b")]
    needed = pairs.select(*tiles, F.explode(F.array("a", "b")).alias("block")).distinct()
    return (needed.join(blocks, "block").select("tile_a", "tile_b", "block", "vertices", "copies", "vectors")
            .repartition("tile_a", "tile_b").sortWithinPartitions("tile_a", "tile_b")
            .mapInArrow(compare, "vertex long, links long, root long"))


def near_vectors(vectors: DataFrame, cosine: float = 0.9, axes: int = AXES) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, in double precision.

    ``vectors`` has vec_id and embedding; other columns are ignored. Returns
    vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id that links lead to) and kept (whether that is the vector itself).
    Vectors that are NULL, empty or zero, that hold NULL or non-finite numbers
    or that have no id are linked with nothing; shorter vectors count as
    filled up with zeros. Repeated rows are vectors of their own; equal ones
    are compared once.
    """
    usable = F.expr("vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0) AND "
                    "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<float>").alias("embedding"))
    rows = rows.withColumn("key", F.when(usable, F.struct(F.xxhash64("embedding").alias("x"), F.hash("embedding").alias("y"))))
    classes = materialize_table(
        rows.filter("key IS NOT NULL").groupBy("key")
        .agg(F.min("vec_id").alias("vertex"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "distinct_vectors")
    keyed = rows.select("vec_id", "key").join(classes.select("key", "vertex", "copies"), "key", "left")
    size = classes.agg(F.max(F.size("embedding"))).first()[0]
    if size is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    # Unit vectors with this cosine are so far apart; a little more allows for rounding.
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    leading = principal_axes(classes, size, min(axes, size))
    blocks = materialize_table(_blocks(classes, leading, reach), "vector_blocks")
    links = materialize_table(_links(blocks, _near_blocks(blocks, reach), leading, reach, cosine), "vector_links")
    roots = connected_components(links.select(F.col("vertex").alias("a"), F.col("root").alias("b")))
    total = links.groupBy("vertex").agg(F.sum("links").alias("links"))
    found = classes.select("vertex").join(total, "vertex", "left").join(roots, "vertex", "left")
    component = F.coalesce("root", "vertex", "vec_id")
    return keyed.join(found, "vertex", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
