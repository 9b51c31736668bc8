"""How much two shapes share and how near they are, in NumPy, for one pair at a time.

Both work on shapes of any length in bounded memory: they take the edges that
can matter in blocks. See ``geoferry.functions.kernels`` for how shapes arrive.
"""

from __future__ import annotations

import numpy as np

from geoferry.functions.kernels import POLYGONAL, Shape, _local, _near_segment, _proper_crossing, classify_points

# Table cells that a block of comparisons may have, and vertex heights taken at a time.
BLOCK = 1_000_000
HEIGHTS = 64


def _common_box(a: Shape, b: Shape):
    va, vb = a.vertices(), b.vertices()
    return np.maximum(va.min(axis=0), vb.min(axis=0)), np.minimum(va.max(axis=0), vb.max(axis=0))


def _crossing_heights(x, slope, bottom, peak, low, high):
    """Heights between ``low`` and ``high`` where two of the edges ``x + slope * height`` cross."""
    found, step = [], max(BLOCK // max(len(x), 1), 1)
    bottom, peak = np.maximum(bottom, low), np.minimum(peak, high)
    for i in range(0, len(x), step):
        block = slice(i, i + step)
        with np.errstate(divide="ignore", invalid="ignore"):
            y = (x[None, :] - x[block, None]) / (slope[block, None] - slope[None, :])
        on_both = (y > bottom[None, :]) & (y < peak[None, :]) & (y > bottom[block, None]) & (y < peak[block, None])
        found.append(y[on_both])
    return np.unique(np.concatenate(found)) if found else np.zeros(0)


def shared_area(a: Shape, b: Shape) -> float:
    """The area of all points that lie in both polygonal shapes.

    Level lines through all vertices and crossings cut the plane into strips in which edges run side by side. What both
    shapes cover of a strip consists of trapezoids, so its area is the width covered halfway up times the height. A
    point lies in a part if an odd number of the part's edges are to its left, and in a shape if it lies in any part.
    """
    if a.is_empty() or b.is_empty() or a.kind not in POLYGONAL or b.kind not in POLYGONAL:
        return 0.0
    low, high = _common_box(a, b)
    if (low >= high).any():
        return 0.0
    parts = _local(a, low).parts + _local(b, low).parts
    edges = [Shape("POLYGON", [part]).edges() for part in parts]
    part_of = np.repeat(np.arange(len(parts)), [len(e) for e in edges])
    x0, y0, x1, y1 = np.concatenate(edges).T
    right, top = high - low
    # Only edges to the left of a point tell what covers it, so those beyond the common box don't matter.
    used = (y0 != y1) & (np.maximum(y0, y1) > 0) & (np.minimum(y0, y1) <= top) & (np.minimum(x0, x1) <= right)
    if len(np.unique(part_of[used] >= len(a.parts))) < 2:
        return 0.0
    x0, y0, x1, y1, part_of = x0[used], y0[used], x1[used], y1[used], part_of[used]
    slope = (x1 - x0) / (y1 - y0)
    x, bottom, peak = x0 - slope * y0, np.minimum(y0, y1), np.maximum(y0, y1)
    heights = np.unique(np.clip(np.concatenate([bottom, peak, [0.0, top]]), 0.0, top))
    area = 0.0
    for i in range(0, len(heights) - 1, HEIGHTS):
        band = heights[i:i + HEIGHTS + 1]
        here = (peak > band[0]) & (bottom <= band[-1])
        levels = np.union1d(band, _crossing_heights(x[here], slope[here], bottom[here], peak[here], band[0], band[-1]))
        step = max(BLOCK // max(here.sum(), 1), 1)
        for j in range(0, len(levels) - 1, step):
            strip = levels[j:j + step + 1]
            middle = ((strip[:-1] + strip[1:]) / 2)[:, None]
            # An edge owns its lower end only, so that closed rings are crossed an even number of times.
            cuts = (bottom[here] <= middle) & (peak[here] > middle)
            at = np.where(cuts, x[here] + slope[here] * middle, np.inf)
            order = np.argsort(at, axis=1)
            at, owner = np.take_along_axis(at, order, 1), np.where(np.take_along_axis(cuts, order, 1), part_of[here][order], -1)
            covered = [np.zeros(at.shape, dtype=bool), np.zeros(at.shape, dtype=bool)]
            for part in np.unique(owner[owner >= 0]):
                covered[int(part >= len(a.parts))] |= np.cumsum(owner == part, axis=1) % 2 == 1
            both = (covered[0] & covered[1])[:, :-1]
            widths = np.subtract(at[:, 1:], at[:, :-1], out=np.zeros(both.shape), where=both)
            area += float((widths.sum(axis=1) * np.diff(strip)).sum())
    return area


def _segments(shape: Shape) -> np.ndarray:
    """All edges; a lone point is an edge without length."""
    return np.concatenate([np.hstack([r[:-1], r[1:]]) if len(r) > 1 else np.hstack([r, r]) for r in shape.rings if len(r)])


def _reaching(segments: np.ndarray, low, high) -> np.ndarray:
    """The segments whose boxes touch a box."""
    least, most = np.minimum(segments[:, :2], segments[:, 2:]), np.maximum(segments[:, :2], segments[:, 2:])
    return segments[((least <= high) & (most >= low)).all(axis=1)]


def _holds_any(outer: Shape, inner: Shape) -> bool:
    """A ring of ``inner`` starts within a part of ``outer``."""
    starts = np.array([r[0] for r in inner.rings if len(r)])
    return outer.kind in POLYGONAL and any(
        (classify_points(starts, Shape("POLYGON", [part]).edges()) >= 0).any() for part in outer.parts)


def within_distance(a: Shape, b: Shape, distance: float) -> bool:
    """Some point of one shape is at most ``distance`` from some point of the other; holes are outside."""
    if a.is_empty() or b.is_empty():
        return False
    origin = a.vertices()[0]
    a, b = _local(a, origin), _local(b, origin)
    low, high = _common_box(a, b)
    if (low - high > distance).any():
        return False
    va, vb = a.vertices(), b.vertices()
    ea = _reaching(_segments(a), vb.min(axis=0) - distance, vb.max(axis=0) + distance)
    eb = _reaching(_segments(b), va.min(axis=0) - distance, va.max(axis=0) + distance)
    step = max(BLOCK // max(len(ea), 1), 1)
    for i in range(0, len(eb), step):
        block = eb[i:i + step]
        for points, lines in ((block, ea), (ea, block)):
            for end in (points[:, :2], points[:, 2:]):
                if _near_segment(end[:, :1], end[:, 1:], *lines.T, reach=distance).any():
                    return True
        if _proper_crossing(block, ea):
            return True
    # The borders are apart, so each ring lies wholly in or out of the other shape.
    return _holds_any(a, b) or _holds_any(b, a)
