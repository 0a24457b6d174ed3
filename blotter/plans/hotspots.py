"""Spatial hot spots: same-day proximity clusters, dense regions and k-means centres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import calendar_date, is_geocoded
from blotter.operators.graph import connected_components
from blotter.operators.spatial import cell_of, link_cells, on_globe, pack_cell


def incident_proximity_clusters(
    raw: DataFrame, radius_km: float = 0.1, minimum: int = 3
) -> DataFrame:
    """Clusters of same-day incidents chained within ``radius_km`` of each other.

    Places are linked through the grid cells that hold them, and every row
    takes the component of its cell.  Returns clusters with at least
    ``minimum`` distinct incident numbers.
    """
    rows = raw.where(F.col("INCIDENT_NUMBER").isNotNull() & is_geocoded()).select(
        F.unix_date(calendar_date("OCCURRED_ON_DATE")).alias("_day"), "Lat", "Long", "INCIDENT_NUMBER"
    )
    cells = link_cells(rows, "_day", radius_km)
    in_cells = rows.where((F.abs("Lat") < 1e9) & (F.abs("Long") < 1e9)).select(
        cell_of("_day", radius_km).alias("id"), "_day", "INCIDENT_NUMBER"
    )
    per_component_incident = in_cells.join(cells, "id").groupBy("component", "INCIDENT_NUMBER").agg(
        F.date_from_unix_date(F.min("_day")).alias("incident_date"), F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_component_incident.groupBy("component")
        .agg(
            F.min("incident_date").alias("incident_date"),
            F.min("INCIDENT_NUMBER").alias("first_incident"),
            F.count(F.lit(1)).alias("incidents"),
            F.sum("_rows").cast("long").alias("rows"),
        )
        .where(F.col("incidents") >= minimum)
        .select("incident_date", "first_incident", "incidents", "rows")
    )


def density_hotspot_regions(
    c: DataFrame, cell_km: float = 0.25, times_mean: float = 3.0
) -> DataFrame:
    """Dense regions of any shape, with the rows outside them reported as noise.

    Grid-based density clustering: all geocoded rows are binned into square
    cells of ``cell_km``; a cell with at least ``times_mean`` times the mean
    rows of the occupied cells is dense, so repeating every row changes no
    region; dense cells that touch (edge or corner) form one region.  Each region gets its cell count, rows,
    mean location and bounding box; one extra row with NULL ``region``
    counts the noise rows (rows in cells that are not dense).
    """
    side = cell_km / 111.0
    rows = c.where(is_geocoded())
    cells = (
        rows.select(
            F.floor(F.col("Lat") / side).alias("ci"),
            F.floor(F.col("Long") / side).alias("cj"),
            "Lat",
            "Long",
        )
        .groupBy("ci", "cj")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("Lat").alias("_slat"),
            F.sum("Long").alias("_slong"),
            F.min("Lat").alias("min_lat"),
            F.max("Lat").alias("max_lat"),
            F.min("Long").alias("min_long"),
            F.max("Long").alias("max_long"),
        )
        .checkpoint()
    )
    mean_rows = cells.agg(F.avg("rows")).scalar()
    # Cells off the globe have no neighbours and count as noise.
    crowded = F.col("rows") >= F.lit(mean_rows).cast("double") * times_mean
    busy = crowded & on_globe("min_lat", "min_long") & on_globe("max_lat", "max_long")
    dense = cells.where(busy).withColumn(
        "id", pack_cell(F.lit(0), F.col("ci"), F.col("cj"))
    )
    offsets = F.array(
        *[
            F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"))
            for a, b in [(0, 1), (1, -1), (1, 0), (1, 1)]
        ]
    )
    touching = (
        dense.select("ci", "cj", "id", F.explode(offsets).alias("o"))
        .select(
            F.col("id").alias("src"),
            (F.col("ci") + F.col("o.di")).alias("ci"),
            (F.col("cj") + F.col("o.dj")).alias("cj"),
        )
        .join(dense.select("ci", "cj", F.col("id").alias("dst")), ["ci", "cj"])
        .select("src", "dst")
    )
    comp = connected_components(dense.select("id"), touching)
    regions = (
        dense.join(comp, "id")
        .groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.sum("rows").cast("long").alias("rows"),
            (F.sum("_slat") / F.sum("rows")).alias("mean_lat"),
            (F.sum("_slong") / F.sum("rows")).alias("mean_long"),
            F.min("min_lat").alias("min_lat"),
            F.max("max_lat").alias("max_lat"),
            F.min("min_long").alias("min_long"),
            F.max("max_long").alias("max_long"),
        )
        .select(
            F.format_string("R%d", F.col("component")).alias("region"),
            "cells", "rows", "mean_lat", "mean_long", "min_lat", "max_lat", "min_long", "max_long",
        )
    )
    noise = (
        cells.where(~F.coalesce(busy, F.lit(False)))
        .groupBy()
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
            (F.sum("_slat") / F.sum("rows")).alias("mean_lat"),
            (F.sum("_slong") / F.sum("rows")).alias("mean_long"),
            F.min("min_lat").alias("min_lat"),
            F.max("max_lat").alias("max_lat"),
            F.min("min_long").alias("min_long"),
            F.max("max_long").alias("max_long"),
        )
        .select(F.lit(None).cast("string").alias("region"), "*")
    )
    return regions.unionByName(noise)


def hotspot_kmeans(
    c: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 40
) -> DataFrame:
    """``k`` hot-spot centres by k-means over all geocoded rows.

    Uses Spark ML's distributed k-means (k-means|| start, Lloyd steps);
    returns each centre with the number of rows nearest to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    rows = c.where(is_geocoded()).select("Lat", "Long")
    vec = VectorAssembler(inputCols=["Lat", "Long"], outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-7, featuresCol="features").fit(vec)
    centres = model.clusterCenters()
    spark = c.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(p[0]), float(p[1])) for i, p in enumerate(centres)],
        "cluster int, center_lat double, center_long double",
    )
    sizes = (
        model.transform(vec)
        .groupBy(F.col("prediction").cast("int").alias("cluster"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return centre_df.join(sizes, "cluster", "left").select(
        "cluster", "center_lat", "center_long", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
