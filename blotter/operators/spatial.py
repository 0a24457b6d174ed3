"""Spatial grouping: linking nearby points without comparing all pairs.

Points are binned into square cells whose diagonal is just under the
link radius, so every two points of one cell are linked and a cell can
stand for all its points.  Only points of neighbouring cells are
compared, and identical coordinates are merged first, so a place that
holds many rows is one point.

The map of each group is cut into tiles of many cells.  A tile also gets
the cells just beyond two of its edges, so every pair of neighbours meets
in some tile, and a point is sent once, or again if it lies at an edge.
Tasks link the cells of their tiles; what is left to join across tiles is
one edge for each linked cell at an edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import KM_PER_DEGREE
from blotter.operators.graph import connected_components, smallest_linked

# Cells are shrunk by this factor so rounding can never put two points of
# one cell just over the radius.
_SAFETY = 1.0 - 1e-9


# Packed cell ids: three 21-bit fields (group, row, column), each offset
# to be non-negative.  Row and column fit for |Lat|, |Long| below about
# 660 degrees at the smallest cell size used here.
_FIELD_BITS = 21
_OFFSET = 1 << (_FIELD_BITS - 1)


def pack_cell(group, ci, cj):
    """One bigint id for (group, row, column) of a grid cell; nearby cells get nearby ids."""
    return (
        F.shiftleft((group + F.lit(_OFFSET)).cast("long"), 2 * _FIELD_BITS)
        + F.shiftleft((ci + F.lit(_OFFSET)).cast("long"), _FIELD_BITS)
        + (cj + F.lit(_OFFSET)).cast("long")
    )


def cell_id(group, ci, cj):
    """Like pack_cell for cells on the globe; cells far off it get a negative hash as their id."""
    fits = (F.abs(ci) < _OFFSET) & (F.abs(cj) < _OFFSET)
    return F.when(fits, pack_cell(group, ci, cj)).otherwise(-1 - F.shiftrightunsigned(F.xxhash64(group, ci, cj), 1))


def on_globe(lat: str = "Lat", long: str = "Long"):
    """Coordinates within the valid range of latitudes and longitudes."""
    return (F.abs(F.col(lat)) <= 90.0) & (F.abs(F.col(long)) <= 180.0)


def cell_side_degrees(radius_km: float) -> float:
    """Side of a square cell (degrees) whose diagonal is just under ``radius_km``."""
    return radius_km / KM_PER_DEGREE / math.sqrt(2.0) * _SAFETY


def _neighbour_offsets(reach: int) -> list[tuple[int, int]]:
    """Cell offsets, one of each +/- pair, within ``reach`` cells."""
    return [
        (di, dj)
        for di in range(0, reach + 1)
        for dj in range(-reach, reach + 1)
        if (di, dj) > (0, 0)
    ]


# Cells along each side of a tile.
_TILE = 64
# A cell is split into this many sub-cells along each side.
_SUB = 8
# Points that a task links at once, and pairs that it compares at once.
_POINTS = 200_000
_PAIRS = 2_000_000


def cell_of(group: str, radius_km: float):
    """Id of the cell in which ``Lat`` and ``Long`` lie, as in :func:`link_cells`."""
    ci, cj = (F.floor(F.floor(F.col(x) / (cell_side_degrees(radius_km) / _SUB)) / _SUB) for x in ("Lat", "Long"))
    return cell_id(F.col(group).cast("long"), ci, cj)


def _expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every element of the ranges that begin at starts, after the number of its range."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _pairs(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(item, x, y) for all x of an item's range at a and all y of its range at b, in blocks."""
    item, x = _expand(a, n_a)
    block = np.cumsum(n_b[item]) // _PAIRS
    for part in np.split(np.arange(len(item)), np.flatnonzero(np.diff(block)) + 1):
        which, y = _expand(b[item[part]], n_b[item[part]])
        yield item[part][which], x[part][which], y


def _link_tiles(tile: np.ndarray, ti, tj, lat, long, radius_km: float) -> tuple[np.ndarray, ...]:
    """Cells of whole tiles with the smallest cell that each is linked to: tile, ci, cj, root_ci, root_cj, own.

    ``tile`` numbers the tiles.  Cells beyond a tile's edges are not its own,
    and are returned only if they are linked to others.
    """
    side = cell_side_degrees(radius_km)
    fine, r_deg = side / _SUB, radius_km / KM_PER_DEGREE
    reach = int(math.floor(r_deg / side)) + 1
    fi, fj = (np.floor(x / fine).astype("int64") for x in (lat, long))
    ci, cj = fi // _SUB, fj // _SUB
    # Rows and columns are wide enough for neighbours beyond both edges.
    width = _TILE + 3 * reach
    key = (tile * width + ci - ti * _TILE) * width + cj - tj * _TILE + reach
    place = (key * _SUB + fi % _SUB) * _SUB + fj % _SUB
    order = np.argsort(place)
    lat, long = lat[order], long[order]
    # Sub-cells are ranges of points, and cells ranges of sub-cells.
    subs, sub_at, sub_n = np.unique(place[order], return_index=True, return_counts=True)
    first = order[sub_at]
    fi, fj = fi[first], fj[first]
    cells, at, n = np.unique(subs // _SUB**2, return_index=True, return_counts=True)

    a, b = [], []
    for di, dj in _neighbour_offsets(reach):
        other = np.searchsorted(cells, cells + di * width + dj)
        found = np.flatnonzero(cells[np.minimum(other, len(cells) - 1)] == cells + di * width + dj)
        a.append(found)
        b.append(other[found])
    a, b = np.concatenate(a), np.concatenate(b)
    linked = np.zeros(len(a), dtype=bool)
    for pair, x, y in _pairs(at[a], n[a], at[b], n[b]):
        gap_i, gap_j = np.abs(fi[x] - fi[y]), np.abs(fj[x] - fj[y])
        far = np.hypot(gap_i + 1, gap_j + 1) * fine
        near = np.hypot(np.maximum(gap_i - 1, 0), np.maximum(gap_j - 1, 0)) * fine
        # Margins keep rounding from turning a sure link into a false one, or hiding a possible one.
        linked[pair[far <= r_deg * (1 - 1e-9)]] = True
        maybe = (near <= r_deg * (1 + 1e-9)) & ~linked[pair]
        pair, x, y = pair[maybe], x[maybe], y[maybe]
        for item, p, q in _pairs(sub_at[x], sub_n[x], sub_at[y], sub_n[y]):
            km = KM_PER_DEGREE * np.sqrt((lat[p] - lat[q]) ** 2 + (long[p] - long[q]) ** 2)
            linked[pair[item[km <= radius_km]]] = True

    root = smallest_linked(len(cells), a[linked], b[linked])
    first = first[at]
    ci, cj = ci[first], cj[first]
    own = (ci - ti[first] * _TILE < _TILE) & (cj - tj[first] * _TILE < _TILE)
    kept = own | (np.bincount(root, minlength=len(cells))[root] > 1)
    return tuple(x[kept] for x in (tile[first], ci, cj, ci[root], cj[root], own))


def tiles_of(points: DataFrame, group: str, radius_km: float) -> DataFrame:
    """Distinct points (g, Lat, Long) with each tile (ti, tj) that gets them; tiles are whole and in order in a partition."""
    side = cell_side_degrees(radius_km)
    # Cells d apart along an axis are at least (d - 1) sides apart.
    reach = int(math.floor(radius_km / KM_PER_DEGREE / side)) + 1

    def tiles(x: str):
        cell = F.floor(F.floor(F.col(x) / (side / _SUB)) / _SUB)
        return F.explode(F.sequence(F.floor((cell - reach) / _TILE), F.floor(cell / _TILE)))

    return (
        points.where((F.abs("Lat") < 1e9) & (F.abs("Long") < 1e9))
        .select(F.col(group).cast("long").alias("g"), "Lat", "Long", tiles("Lat").alias("ti"))
        .select("*", tiles("Long").alias("tj"))
        .repartition("g", "ti", "tj")
        .distinct()
        .sortWithinPartitions("g", "ti", "tj")
    )


def link_cells(points: DataFrame, group: str, radius_km: float) -> DataFrame:
    """The occupied cells (``id``, see :func:`cell_of`) and the ``component`` of each.

    ``points`` has columns ``group`` (an integer; points link only within
    a group, e.g. a day number), ``Lat`` and ``Long``; points off the
    globe link like any others, but coordinates that are no numbers or
    beyond a billion degrees are left out.  Two points are linked when 111 km x their Euclidean
    distance in degrees is at most ``radius_km``; components include
    chains.  A component is named by the packed id of its smallest cell.

    Every cell is split into sub-cells.  Two neighbouring
    cells are linked outright when some pair of their occupied sub-cells
    lies wholly within the radius; points are compared only for sub-cell
    pairs that straddle the radius, in cell pairs not already linked.  So
    the work per pair of cells is bounded by the occupied sub-cells,
    however many points a busy place holds.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def linked(columns: list[np.ndarray], ends: np.ndarray) -> pa.RecordBatch:
            g, lat, long, ti, tj = columns
            tile = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            tile, *cells = _link_tiles(tile, ti, tj, lat, long, radius_km)
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (g[ends - 1][tile], *cells)], names=["g", "ci", "cj", "ri", "rj", "own"]
            )

        def joined() -> tuple[list[np.ndarray], np.ndarray]:
            columns = [np.concatenate(x) for x in zip(*held)]
            new = np.any([np.diff(columns[k]) != 0 for k in (0, 3, 4)], axis=0)
            return columns, np.append(np.flatnonzero(new) + 1, len(columns[0]))

        for batch in batches:
            held.append([x.to_numpy(zero_copy_only=False) for x in batch.columns])
            rows += batch.num_rows
            if rows >= _POINTS:
                columns, ends = joined()
                if len(ends) > 1:
                    # The last tile may go on in the next batch.
                    yield linked([x[: ends[-2]] for x in columns], ends[:-1])
                    columns = [x[ends[-2] :] for x in columns]
                held, rows = [columns], len(columns[0])
        if rows:
            yield linked(*joined())

    cells = (
        tiles_of(points, group, radius_km).mapInArrow(link, "g long, ci long, cj long, ri long, rj long, own boolean")
        .select(cell_id(F.col("g"), F.col("ci"), F.col("cj")).alias("id"), cell_id(F.col("g"), F.col("ri"), F.col("rj")).alias("root"), "own")
        .checkpoint()
    )
    own = cells.where("own").select("id", "root")
    # A cell beyond an edge has a root in this tile and one in its own.
    seams = cells.where("NOT own").select("id", F.col("root").alias("src")).join(own, "id").select("src", F.col("root").alias("dst"))
    seams = seams.where("src <> dst").distinct().checkpoint()
    ends = seams.select(F.explode(F.array("src", "dst")).alias("id"))
    across = connected_components(ends, seams).withColumnRenamed("id", "root")
    return own.join(across, "root", "left").select("id", F.coalesce("component", "root").alias("component"))


def link_components(points: DataFrame, group: str, radius_km: float) -> DataFrame:
    """Each distinct (group, Lat, Long) of ``points`` with its ``component``, as :func:`link_cells` finds them."""
    places = points.select(group, "Lat", "Long").where((F.abs("Lat") < 1e9) & (F.abs("Long") < 1e9)).distinct()
    return places.withColumn("id", cell_of(group, radius_km)).join(link_cells(points, group, radius_km), "id").drop("id")
