"""Connected components and proximity clusters against brute-force versions."""

import random

from pyspark.sql import functions as F

from blotter.operators.cleaning import clean_incidents
from blotter.operators.graph import connected_components
from blotter.plans import hotspots, jobs
from blotter.sources import tables
from tests.brute import proximity_clusters_brute


def _union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in range(n)}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    n = 300
    # A long chain (many rounds without jumping), random extra edges and isolated vertices.
    edges = [(i, i + 1) for i in range(0, 120)]
    edges += [(rng.randrange(150, n), rng.randrange(150, n)) for _ in range(90)]
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == _union_find(n, edges)


def test_proximity_clusters_match_brute_force(spark, root):
    for folder in ("odd", "sf0.1"):
        d = f"{root}/{folder}"
        got = sorted(tuple(r) for r in jobs.incident_proximity_clusters(spark, d).collect())
        assert got == proximity_clusters_brute(d), folder


def test_proximity_clusters_chain_and_repeat(spark):
    import datetime as dt

    day = dt.datetime(2018, 5, 1, 12, 0)
    step = 0.09 / 111  # 90 m apart: neighbours link, ends of the chain do not
    rows = [(f"I{i}", day, 42.3, -71.0 + i * step) for i in range(4)]
    rows += [("I0", day, 42.3, -71.0)] * 3  # repeats of one place
    rows += [("I9", day + dt.timedelta(days=1), 42.3, -71.0)]  # another day
    rows += [("I8", day, 42.3, -71.0 + 10 * step)]  # too far
    df = spark.createDataFrame(rows, "INCIDENT_NUMBER string, OCCURRED_ON_DATE timestamp_ntz, Lat double, Long double")
    got = [tuple(r) for r in hotspots.incident_proximity_clusters(df).collect()]
    assert got == [(dt.date(2018, 5, 1), "I0", 4, 7)]


def test_density_regions_cover_all_rows(spark, odd):
    c = clean_incidents(tables.read_incidents(spark, odd))
    regions = hotspots.density_hotspot_regions(c, cell_km=0.5, times_mean=2.0)
    total = regions.agg(F.sum("rows")).first()[0]
    kept = c.where(
        "Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = -1.0 AND Long = -1.0)"
    ).count()
    assert total == kept
    assert regions.where("region IS NULL").count() == 1


def test_density_regions_join_touching_cells(spark):
    side = 0.25 / 111
    pts = []
    for ci, cj in [(0, 0), (1, 1), (5, 5)]:
        pts += [(42.0 + (ci + 0.5) * side, -71.0 + (cj + 0.5) * side)] * 3
    pts += [(42.0 + 20.5 * side, -71.0 + 0.5 * side)]
    c = spark.createDataFrame(pts, "Lat double, Long double")
    got = hotspots.density_hotspot_regions(c, cell_km=0.25, times_mean=1.1).collect()
    repeated = c.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10)))).drop("copy")
    tenfold = hotspots.density_hotspot_regions(repeated, cell_km=0.25, times_mean=1.1).collect()
    assert sorted((r["cells"], r["rows"]) for r in tenfold) == sorted((r["cells"], 10 * r["rows"]) for r in got)
    sizes = sorted((r["cells"], r["rows"]) for r in got if r["region"] is not None)
    assert sizes == [(1, 3), (2, 6)]
    assert [r["rows"] for r in got if r["region"] is None] == [1]


def test_linking_dense_places_matches_brute_force(spark):
    from blotter.operators.spatial import link_components

    rng = random.Random(17)
    radius = 0.1
    deg = radius / 111
    pts = set()
    # Dense blobs a few radii wide, sparse scatter, and exact repeats, over two days.
    for day in (0, 1):
        for cx, cy in [(42.3, -71.05), (42.3 + 3 * deg, -71.05 + 2.5 * deg), (42.31, -71.07)]:
            for _ in range(120):
                pts.add((day, round(cx + rng.uniform(-1.5, 1.5) * deg, 7), round(cy + rng.uniform(-1.5, 1.5) * deg, 7)))
        for _ in range(60):
            pts.add((day, round(42.28 + rng.uniform(0, 0.05), 7), round(-71.1 + rng.uniform(0, 0.05), 7)))
    pts = sorted(pts)
    df = spark.createDataFrame(pts * 2, "g int, Lat double, Long double")
    got = {(r["g"], r["Lat"], r["Long"]): r["component"] for r in link_components(df, "g", radius).collect()}
    assert len(got) == len(pts)

    index = {p: i for i, p in enumerate(pts)}
    edges = [
        (index[a], index[b])
        for i, a in enumerate(pts)
        for b in pts[i + 1 :]
        if a[0] == b[0] and 111 * ((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) ** 0.5 <= radius
    ]
    roots = _union_find(len(pts), edges)
    by_root: dict[int, set] = {}
    by_comp: dict[int, set] = {}
    for p in pts:
        by_root.setdefault(roots[index[p]], set()).add(p)
        by_comp.setdefault(got[p], set()).add(p)
    assert sorted(map(sorted, by_root.values())) == sorted(map(sorted, by_comp.values()))


def test_density_regions_match_brute_force(spark, odd):
    import math

    import duckdb

    cell_km, times_mean = 0.5, 2.0
    side = cell_km / 111.0
    pts = duckdb.sql(
        f"SELECT Lat, Long FROM read_parquet('{odd}/incidents.parquet') "
        "WHERE Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = -1.0 AND Long = -1.0)"
    ).fetchall()
    counts: dict[tuple, int] = {}
    for lat, lon in pts:
        key = (math.floor(lat / side), math.floor(lon / side))
        counts[key] = counts.get(key, 0) + 1
    min_rows = times_mean * len(pts) / len(counts)
    dense = sorted(k for k, n in counts.items() if n >= min_rows)
    index = {k: i for i, k in enumerate(dense)}
    edges = [
        (index[(i, j)], index[(i + di, j + dj)])
        for (i, j) in dense
        for di, dj in [(0, 1), (1, -1), (1, 0), (1, 1)]
        if (i + di, j + dj) in index
    ]
    roots = _union_find(len(dense), edges)
    regions: dict[int, list] = {}
    for k in dense:
        regions.setdefault(roots[index[k]], []).append(counts[k])
    expected = sorted((len(v), sum(v)) for v in regions.values())
    noise = sum(n for n in counts.values() if n < min_rows)

    c = clean_incidents(tables.read_incidents(spark, odd))
    got = hotspots.density_hotspot_regions(c, cell_km=cell_km, times_mean=times_mean).collect()
    assert sorted((r["cells"], r["rows"]) for r in got if r["region"] is not None) == expected
    assert [r["rows"] for r in got if r["region"] is None] == [noise]


def test_places_off_the_globe_cluster_like_others(spark):
    import datetime as dt

    day = dt.datetime(2018, 5, 1, 12, 0)
    # Made-up rows: three incidents 50 metres apart at impossible places, one far from them.
    places = [(5000.0, -9000.0), (5000.00045, -9000.0), (5000.0009, -9000.0), (5000.1, -9000.0)]
    rows = [(f"I{i}", day, *place) for i, place in enumerate(places)]
    df = spark.createDataFrame(rows, "INCIDENT_NUMBER string, OCCURRED_ON_DATE timestamp_ntz, Lat double, Long double")
    found = hotspots.incident_proximity_clusters(df).collect()
    assert [tuple(r) for r in found] == [(day.date(), "I0", 3, 3)]


def test_nan_coordinates_never_form_a_cluster(spark):
    import datetime as dt

    day = dt.datetime(2018, 5, 1, 12, 0)
    nan = float("nan")
    # Made-up rows: three incidents with unusable coordinates on one day.
    rows = [(f"I{i}", day, nan, -71.0) for i in range(3)] + [("I9", day, nan, nan)]
    df = spark.createDataFrame(rows, "INCIDENT_NUMBER string, OCCURRED_ON_DATE timestamp_ntz, Lat double, Long double")
    assert hotspots.incident_proximity_clusters(df).count() == 0


def test_points_are_sent_once_and_link_across_tiles(spark):
    from blotter.operators.spatial import link_components, tiles_of

    rng = random.Random(5)
    radius = 0.1
    # A grid of 60 m steps over 6 km, so that tiles meet in it, with gaps.
    step = 0.06 / 111
    spots = sorted({(rng.randrange(100), rng.randrange(100)) for _ in range(6000)})
    df = spark.createDataFrame([(1, 42.3 + i * step, -71.1 + j * step) for i, j in spots], "g int, Lat double, Long double")
    assert df.count() <= tiles_of(df, "g", radius).count() <= 1.15 * df.count()

    # Steps to the side and across a corner (85 m) link, two steps do not.
    index = {spot: k for k, spot in enumerate(spots)}
    edges = [
        (k, index[i + di, j + dj])
        for (i, j), k in index.items()
        for di, dj in [(0, 1), (1, -1), (1, 0), (1, 1)]
        if (i + di, j + dj) in index
    ]
    roots = _union_find(len(spots), edges)
    found = {(round((r.Lat - 42.3) / step), round((r.Long + 71.1) / step)): r.component for r in link_components(df, "g", radius).collect()}
    assert len(found) == len(spots)
    assert len(set(found.values())) == len(set(roots.values())) == len({(found[s], roots[k]) for s, k in index.items()})
