"""Brute-force versions of graph-based results, for small inputs."""

from __future__ import annotations

import duckdb


def proximity_clusters_brute(data_dir: str, radius_km: float = 0.1, minimum: int = 3):
    """Same-day proximity clusters by comparing every pair of rows of a day."""
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW r AS SELECT row_number() OVER () AS rid, CAST(OCCURRED_ON_DATE AS DATE) AS d, "
        f"Lat, Long, INCIDENT_NUMBER FROM read_parquet('{data_dir}/incidents.parquet') "
        f"WHERE INCIDENT_NUMBER IS NOT NULL AND Lat IS NOT NULL AND Long IS NOT NULL "
        f"AND NOT (Lat = -1.0 AND Long = -1.0)"
    )
    rows = con.execute("SELECT rid, d, INCIDENT_NUMBER FROM r").fetchall()
    pairs = con.execute(
        f"SELECT a.rid, b.rid FROM r a JOIN r b ON a.d = b.d AND a.rid < b.rid "
        f"WHERE 111 * sqrt(pow(a.Lat - b.Lat, 2) + pow(a.Long - b.Long, 2)) <= {radius_km}"
    ).fetchall()
    parent = {rid: rid for rid, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[int, list] = {}
    for rid, d, inc in rows:
        groups.setdefault(find(rid), []).append((d, inc))
    out = []
    for members in groups.values():
        incs = {inc for _, inc in members}
        if len(incs) >= minimum:
            out.append((members[0][0], min(incs), len(incs), len(members)))
    return sorted(out)
