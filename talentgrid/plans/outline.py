"""Merge neighbouring regions into closed outlines with holes.

Regions may share borders exactly, have different vertices along a common
border, or overlap. Their edges are cut wherever another edge touches them, so
that edges only meet in common end points. Such an edge is on the outline if
just one of its sides is inside a region, and the outline's edges are then
joined into rings. Cutting and the test of sides are joins of edges that lie
near each other; only the finished outline of a group is gathered, as it is
one row of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import atan2, tau

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.functions.geo import albers_inverse
from talentgrid.operators.checks import materialize_table

# Coordinates are whole multiples of this length, in metres. Points closer than TOUCH of them to an edge lie on it.
GRID = 0.001
TOUCH = 2.0
# Side of the cells and width of the strips in which edges meet, in metres.
CELL = 40_000.0
# Smaller pieces and holes, in square metres, are left out.
LEAST_AREA = 1.0
# Rays run along lines that no two grid points share.
_SHEAR = 0.3183098861837907
ENDS = ["x1", "y1", "x2", "y2"]


def region_edges(regions: DataFrame) -> DataFrame:
    """(outline, polygon, x1, y1, x2, y2): the edges of ``regions`` (outline, geometry) on the grid, ends in order.

    ``outline`` says which regions are merged. Open rings are closed. Edges
    that a polygon has twice cancel out.
    """
    polygons = regions.select("outline", F.explode("geometry").alias("p")).withColumn("polygon", F.monotonically_increasing_id())
    polygons = materialize_table(polygons, "outline_polygons")
    ring = polygons.select("outline", "polygon", F.explode("p").alias("ring")).filter("size(ring) > 2")
    points = F.transform("ring", lambda v: F.struct(F.round(v[0] / GRID).alias("x"), F.round(v[1] / GRID).alias("y")))
    closed = ring.select("outline", "polygon", F.concat(points, F.slice(points, 1, 1)).alias("v"))
    pairs = F.explode(F.arrays_zip(F.slice("v", 1, F.size("v") - 1).alias("a"), F.slice("v", 2, F.size("v") - 1).alias("b")))
    return _odd(closed.select("outline", "polygon", pairs.alias("e"))
                .select("outline", "polygon", F.least("e.a", "e.b").alias("a"), F.greatest("e.a", "e.b").alias("b"))
                .select("outline", "polygon", F.col("a.x").alias("x1"), F.col("a.y").alias("y1"),
                        F.col("b.x").alias("x2"), F.col("b.y").alias("y2")))


def _odd(edges: DataFrame) -> DataFrame:
    """Edges that a polygon has an odd number of times; edges without length have no sides."""
    return (edges.filter("x1 <> x2 OR y1 <> y2").groupBy("outline", "polygon", *ENDS).count()
            .filter("count % 2 = 1").drop("count"))


def _cells(low: Column, high: Column, size: float) -> Column:
    margin = TOUCH * 2
    return F.explode(F.sequence(F.floor((low - margin) * GRID / size), F.floor((high + margin) * GRID / size)))


def _cuts(edges: DataFrame) -> DataFrame:
    """(outline, ends, x, y): points at which each distinct edge is touched or crossed by another one."""
    listed = (edges.select("outline", *ENDS).distinct()
              .withColumn("cx", _cells(F.col("x1"), F.col("x2"), CELL))
              .withColumn("cy", _cells(F.least("y1", "y2"), F.greatest("y1", "y2"), CELL)))
    a, b = (listed.select("outline", "cx", "cy", F.struct(*ENDS).alias(name)) for name in "ab")
    # Each pair once, so that both edges get the very same crossing point.
    near = (a.join(b, ["outline", "cx", "cy"]).filter("a < b").filter("greatest(a.x1, b.x1) <= least(a.x2, b.x2) + 4")
            .select("outline", "a", "b").distinct())

    def cross(ux: Column, uy: Column, vx: Column, vy: Column) -> Column:
        return ux * vy - uy * vx

    def vector(e: str) -> tuple[Column, Column]:
        return F.col(f"{e}.x2") - F.col(f"{e}.x1"), F.col(f"{e}.y2") - F.col(f"{e}.y1")

    def touch(e: str, other: str, end: int) -> Column:
        """The ``end`` of ``other`` if it lies on ``e``."""
        (dx, dy), x, y = vector(e), F.col(f"{other}.x{end}"), F.col(f"{other}.y{end}")
        px, py = x - F.col(f"{e}.x1"), y - F.col(f"{e}.y1")
        along, length = px * dx + py * dy, dx * dx + dy * dy
        on = (along > 0) & (along < length) & (F.abs(cross(dx, dy, px, py)) <= TOUCH * F.sqrt(length))
        return F.when(on, F.struct(F.col(e).alias("e"), x.alias("x"), y.alias("y")))

    (ax, ay), (bx, by) = vector("a"), vector("b")
    gx, gy = F.col("b.x1") - F.col("a.x1"), F.col("b.y1") - F.col("a.y1")
    turn = cross(ax, ay, bx, by)
    on_a, on_b = F.try_divide(cross(gx, gy, bx, by), turn), F.try_divide(cross(gx, gy, ax, ay), turn)
    crossing = (on_a > 0) & (on_a < 1) & (on_b > 0) & (on_b < 1)
    touches = [touch(e, o, end) for e, o in ("ab", "ba") for end in (1, 2)]
    # Edges that touch do not cross as well.
    free = F.coalesce(*touches).isNull() & crossing
    meet = [F.when(free, F.struct(F.col(e).alias("e"), F.round(F.col("a.x1") + on_a * ax).alias("x"),
                                  F.round(F.col("a.y1") + on_a * ay).alias("y"))) for e in "ab"]
    return (near.select("outline", F.explode(F.array_compact(F.array(*touches, *meet))).alias("c"))
            .select("outline", *[F.col(f"c.e.{end}").alias(end) for end in ENDS], "c.x", "c.y")
            .filter("NOT (x = x1 AND y = y1) AND NOT (x = x2 AND y = y2)"))


def cut_edges(edges: DataFrame) -> DataFrame:
    """``edges`` cut so that they meet in common ends only. Rounding can make new contacts, so it is repeated."""
    edges = materialize_table(edges, "outline_edges")
    while True:
        cuts = materialize_table(_cuts(edges), "outline_cuts")
        if cuts.isEmpty():
            return edges
        # Points of an edge in the order of their distance from its first end.
        far = (F.col("x") - F.col("x1")) ** 2 + (F.col("y") - F.col("y1")) ** 2
        points = cuts.groupBy("outline", *ENDS).agg(F.sort_array(F.collect_set(F.struct(far, "x", "y"))).alias("cut"))
        at = F.transform(F.coalesce("cut", F.array().cast(points.schema["cut"].dataType)), lambda c: F.struct(c["x"].alias("x"), c["y"].alias("y")))
        nodes = F.concat(F.array(F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"))), at,
                         F.array(F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))))
        parts = (edges.join(points, ["outline", *ENDS], "left").select("outline", "polygon", nodes.alias("v"))
                 .select("outline", "polygon", F.explode(F.arrays_zip(F.slice("v", 1, F.size("v") - 1).alias("a"),
                                                                      F.slice("v", 2, F.size("v") - 1).alias("b"))).alias("e"))
                 .select("outline", "polygon", F.least("e.a", "e.b").alias("a"), F.greatest("e.a", "e.b").alias("b")))
        edges = materialize_table(_odd(parts.select("outline", "polygon", F.col("a.x").alias("x1"), F.col("a.y").alias("y1"),
                                                    F.col("b.x").alias("x2"), F.col("b.y").alias("y2"))), "outline_edges")


def outer_edges(edges: DataFrame) -> DataFrame:
    """Cut ``edges`` with a region on one side only, written so that it is on their left.

    A side is inside a polygon if a ray from it crosses the polygon's edges an odd number of times.
    """
    def sheared(end: int) -> Column:
        return F.col(f"x{end}") + _SHEAR * F.col(f"y{end}")

    placed = edges.withColumns({"u1": sheared(1), "u2": sheared(2)})
    placed = placed.withColumns({"left": F.least("u1", "u2"), "right": F.greatest("u1", "u2")})
    middle = (placed.select("outline", *ENDS, ((F.col("u1") + F.col("u2")) / 2).alias("u"), ((F.col("y1") + F.col("y2")) / 2).alias("v"))
              .distinct().withColumn("strip", F.floor(F.col("u") * GRID / CELL)))
    above = placed.select("outline", "polygon", F.struct(*ENDS).alias("edge"), "u1", "u2", "left", "right", F.col("y1").alias("v1"), F.col("y2").alias("v2"),
                          _cells(F.col("left"), F.col("right"), CELL).alias("strip"))
    height = F.col("v1") + (F.col("u") - F.col("u1")) * F.try_divide(F.col("v2") - F.col("v1"), F.col("u2") - F.col("u1"))
    crossed = (middle.join(above, ["outline", "strip"]).filter((F.col("left") <= F.col("u")) & (F.col("u") < F.col("right")))
               .filter((F.struct(*ENDS) != F.col("edge")) & (height > F.col("v"))).select("outline", *ENDS, "polygon", F.lit(1).alias("above"), F.lit(0).alias("own")))
    own = edges.select("outline", *ENDS, "polygon", F.lit(0).alias("above"), F.lit(1).alias("own"))
    sides = (crossed.unionByName(own).groupBy("outline", *ENDS, "polygon")
             .agg((F.sum("above") % 2).alias("upper"), ((F.sum("above") + F.sum("own")) % 2).alias("lower"))
             .groupBy("outline", *ENDS).agg(F.max("upper").alias("upper"), F.max("lower").alias("lower"))
             .filter("upper <> lower"))
    forward = (F.col("upper") == 1) == (sheared(1) < sheared(2))
    return sides.select("outline", *[F.when(forward, F.col(a)).otherwise(F.col(b)).alias(a)
                                     for a, b in zip(ENDS, ["x2", "y2", "x1", "y1"], strict=True)])


def _rings(edges: np.ndarray) -> Iterator[np.ndarray]:
    """Closed rings of directed edges (x1, y1, x2, y2) with the inside on the left; none passes a point twice."""
    starts, ends = (list(map(tuple, side.tolist())) for side in (edges[:, :2], edges[:, 2:]))
    leaving: dict[tuple, list[int]] = {}
    for i, start in enumerate(starts):
        leaving.setdefault(start, []).append(i)

    def following(i: int) -> int:
        """The first edge clockwise from the one that leads to its start: the inside between them is connected."""
        at, choices = ends[i], leaving[ends[i]]
        if len(choices) == 1:
            return choices[0]
        back = atan2(starts[i][1] - at[1], starts[i][0] - at[0])
        return min(choices, key=lambda c: (back - atan2(ends[c][1] - at[1], ends[c][0] - at[0])) % tau or tau)

    used = [False] * len(starts)
    for i in range(len(starts)):
        path: list[tuple] = []
        place: dict[tuple, int] = {}
        while not used[i]:
            used[i] = True
            if (begin := place.get(starts[i])) is not None:
                yield np.array(path[begin:])
                for point in path[begin:]:
                    del place[point]
                del path[begin:]
            place[starts[i]] = len(path)
            path.append(starts[i])
            i = following(i)
        if path:
            yield np.array(path)


def _area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x @ np.roll(y, -1) - y @ np.roll(x, -1)) / 2


def _holds(ring: np.ndarray, x: float, y: float) -> bool:
    (x1, y1), (x2, y2) = ring.T, np.roll(ring, -1, axis=0).T
    across = (x1 <= x) != (x2 <= x)
    return bool((across & (y1 + (x - x1) * (y2 - y1) / np.where(across, x2 - x1, 1) > y)).sum() % 2)


def _assemble(edges: pd.DataFrame) -> pd.DataFrame:
    """Pieces of one outline with their holes."""
    rings = [r * GRID for r in _rings(edges[ENDS].to_numpy())]
    sized = [(a, r) for r in rings if abs(a := _area(r)) >= LEAST_AREA]
    outer = sorted(((a, r) for a, r in sized if a > 0), key=lambda p: p[0])
    holes: list[list] = [[] for _ in outer]
    for area, ring in sized:
        if area < 0:
            # Rings meet in vertices only, so the middle of an edge is inside or outside. The smallest ring around it counts.
            x, y = (ring[0] + ring[1]) / 2
            holes[next(i for i, (_, around) in enumerate(outer) if _holds(around, x, y))].append((area, ring))
    pieces = sorted(((*around.min(axis=0).tolist(), area, around, own) for (area, around), own in zip(outer, holes, strict=True)),
                    key=lambda p: p[:2])
    return pd.DataFrame([{"outline": edges["outline"].iloc[0], "part": i, "area": area + sum(a for a, _ in own), "n_holes": len(own),
                          "rings": [np.vstack([r, r[:1]]).tolist() for r in (around, *(r for _, r in own))]}
                         for i, (_, _, area, around, own) in enumerate(pieces, 1)],
                        columns=["outline", "part", "area", "n_holes", "rings"])


def merge_regions(regions: DataFrame) -> DataFrame:
    """Merged pieces of ``regions`` (outline, geometry): outline, part, area, n_holes and ``rings`` in metres.

    Regions with the same ``outline`` are merged. Pieces are numbered from 1
    by their smallest easting, then northing. The first ring is the outer one,
    counter-clockwise; holes follow, clockwise. Pieces that meet in points
    only are separate, and so are holes.
    """
    kind = regions.schema["outline"].dataType.simpleString()
    return outer_edges(cut_edges(region_edges(regions))).groupBy("outline").applyInPandas(
        _assemble, f"outline {kind}, part int, area double, n_holes int, rings array<array<array<double>>>")


def lonlat_outline(merged: DataFrame) -> DataFrame:
    """:func:`merge_regions`' result with ``geometry`` in longitude and latitude instead of ``rings``."""
    merged = materialize_table(merged, "outline_pieces")
    points = (merged.select("outline", "part", F.posexplode("rings").alias("ring", "r"))
              .select("outline", "part", "ring", F.posexplode("r").alias("place", "v"))
              .select("outline", "part", "ring", "place", F.col("v")[0].alias("x"), F.col("v")[1].alias("y")))
    rings = albers_inverse(points, "x", "y").groupBy("outline", "part", "ring").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", F.array("lon", "lat").alias("p")))), lambda s: s["p"]).alias("r"))
    geometry = rings.groupBy("outline", "part").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ring", "r"))), lambda s: s["r"]).alias("geometry"))
    return merged.drop("rings").join(geometry, ["outline", "part"])
