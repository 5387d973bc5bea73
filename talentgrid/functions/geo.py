"""Geometry as column expressions: Albers inverse projection and segment tests.

The inverse of the ellipsoidal Albers equal-area conic projection follows
Snyder (1987), *Map Projections: A Working Manual*, chapter 14, written as
built-in column arithmetic so it runs inside generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Albers:
    """Albers equal-area conic on an ellipsoid; angles in degrees, lengths in metres."""

    # GRS80 ellipsoid: semi-major axis and inverse flattening.
    a: float = 6378137.0
    inv_f: float = 298.257222101
    # Standard parallels, latitude and longitude of origin (conterminous US).
    lat1: float = 29.5
    lat2: float = 45.5
    lat0: float = 23.0
    lon0: float = -96.0
    false_easting: float = 0.0
    false_northing: float = 0.0

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def _q(self, phi: float) -> float:
        s, e, e2 = math.sin(phi), self.e, self.e2
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, C, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self._q(p1), self._q(p2), self._q(p0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1)
        c = m1 * m1 + n * q1
        rho0 = self.a * math.sqrt(c - n * q0) / n
        return n, c, rho0


US_ALBERS = Albers()


def to_albers(lon: Column, lat: Column, proj: Albers = US_ALBERS) -> tuple[Column, Column]:
    """Easting and northing in metres of a point in degrees (eq. 14-1 to 14-4 and 3-12)."""
    n, c, rho0 = proj.constants
    e, e2 = proj.e, proj.e2
    s = F.sin(F.radians(lat))
    q = (1 - e2) * (s / (1 - e2 * s * s) - F.log((1 - e * s) / (1 + e * s)) / (2 * e))
    rho = F.sqrt(F.greatest(c - n * q, F.lit(0.0))) * (proj.a / n)
    # Degrees from the central meridian, the shorter way round.
    east = F.pmod(lon - proj.lon0 + 180, F.lit(360.0)) - 180
    theta = F.radians(east) * n
    return rho * F.sin(theta) + proj.false_easting, rho0 - rho * F.cos(theta) + proj.false_northing


def albers_inverse(df: DataFrame, x: str, y: str, lon: str = "lon", lat: str = "lat",
                   proj: Albers = US_ALBERS, refinements: int = 1) -> DataFrame:
    """Add ``lon``/``lat`` degrees for easting ``x`` / northing ``y`` metres.

    Latitude comes from the authalic latitude by Snyder's series (eq. 3-18,
    error of order e^8, well below a millimetre), then ``refinements``
    fixed-point steps of eq. 14-19. Each step is a separate projection that
    reads the previous latitude once as a column, so expressions stay small.
    """
    n, c, rho0 = proj.constants
    a, e, e2 = proj.a, proj.e, proj.e2
    qp = proj._q(math.pi / 2)
    xs = F.col(x) - F.lit(proj.false_easting)
    dy = F.lit(rho0) - (F.col(y) - F.lit(proj.false_northing))
    sign = 1.0 if n > 0 else -1.0
    theta = F.atan2(F.lit(sign) * xs, F.lit(sign) * dy)
    q = (F.lit(c) - (xs * xs + dy * dy) * F.lit(n * n / (a * a))) / F.lit(n)
    e4, e6 = e2 * e2, e2 * e2 * e2
    k2 = e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040
    k4 = 23 * e4 / 360 + 251 * e6 / 3780
    k6 = 761 * e6 / 45360
    out = (df.withColumn("_q", q)
           .withColumn(lon, F.lit(proj.lon0) + F.degrees(theta / F.lit(n)))
           .withColumn("_beta", F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_q") / F.lit(qp))))))
    beta = F.col("_beta")
    out = out.withColumn("_phi", beta + F.lit(k2) * F.sin(2 * beta) + F.lit(k4) * F.sin(4 * beta)
                         + F.lit(k6) * F.sin(6 * beta))
    for _ in range(refinements):
        phi = F.col("_phi")
        s = F.sin(phi)
        one_minus = F.lit(1.0) - F.lit(e2) * s * s
        step = (one_minus * one_minus / (F.lit(2.0) * F.cos(phi))) * (
            F.col("_q") / F.lit(1 - e2) - s / one_minus
            + F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s)))
        out = out.withColumn("_phi", F.when(F.abs(phi) < F.lit(math.pi / 2 - 1e-12), phi + step)
                             .otherwise(phi))
    return out.withColumn(lat, F.degrees(F.col("_phi"))).drop("_q", "_beta", "_phi")


def albers_forward(lon_deg: float, lat_deg: float, proj: Albers = US_ALBERS) -> tuple[float, float]:
    """Forward projection of one point (Snyder eqs. 14-1 to 14-4), for checks and tests."""
    n, c, rho0 = proj.constants
    phi = math.radians(lat_deg)
    rho = proj.a * math.sqrt(c - n * proj._q(phi)) / n
    theta = n * math.radians(lon_deg - proj.lon0)
    return proj.false_easting + rho * math.sin(theta), proj.false_northing + rho0 - rho * math.cos(theta)


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(ax, ay, bx, by, px, py) -> Column:
    return (F.least(ax, bx) <= px) & (px <= F.greatest(ax, bx)) & (F.least(ay, by) <= py) & (
        py <= F.greatest(ay, by))


def segments_touch(a: tuple, b: tuple) -> Column:
    """True when closed segments ``a`` and ``b`` share any point.

    Each is ``(x1, y1, x2, y2)`` columns. Proper crossings, touching
    endpoints and collinear overlaps all count.
    """
    ax1, ay1, ax2, ay2 = a
    bx1, by1, bx2, by2 = b
    d1 = _orient(bx1, by1, bx2, by2, ax1, ay1)
    d2 = _orient(bx1, by1, bx2, by2, ax2, ay2)
    d3 = _orient(ax1, ay1, ax2, ay2, bx1, by1)
    d4 = _orient(ax1, ay1, ax2, ay2, bx2, by2)
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    return (proper
            | ((d1 == 0) & _on_segment(bx1, by1, bx2, by2, ax1, ay1))
            | ((d2 == 0) & _on_segment(bx1, by1, bx2, by2, ax2, ay2))
            | ((d3 == 0) & _on_segment(ax1, ay1, ax2, ay2, bx1, by1))
            | ((d4 == 0) & _on_segment(ax1, ay1, ax2, ay2, bx2, by2)))
