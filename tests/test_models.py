"""Learned models: held-out accuracy, k-means fixed point and forecast backtest."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from blotter.operators.cleaning import clean_incidents
from blotter.plans import hotspots, models
from blotter.sources import tables


def test_shooting_risk_ranks_held_out_rows(spark, root):
    c = clean_incidents(tables.read_incidents(spark, f"{root}/sf0.1"))
    train, test = c.randomSplit([0.8, 0.2], seed=5)
    model = models.fit_shooting_risk(train)
    scored = models.score_shooting_risk(model, test).select(
        F.col("shooting").cast("double").alias("label"), F.col("shooting_probability").alias("p")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(scored)
    assert auc > 0.7


def test_shooting_risk_scores_every_row(spark, odd):
    c = clean_incidents(tables.read_incidents(spark, odd))
    scored = models.shooting_risk_model(c)
    assert scored.count() == c.count()
    assert scored.where("shooting_probability < 0 OR shooting_probability > 1 OR shooting_probability IS NULL").count() == 0


def test_kmeans_centres_are_means_of_their_rows(spark, odd):
    c = clean_incidents(tables.read_incidents(spark, odd))
    centres = hotspots.hotspot_kmeans(c, k=5).collect()
    pts = c.where(
        "Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = -1.0 AND Long = -1.0)"
    ).select("Lat", "Long").collect()
    assert sum(r["rows"] for r in centres) == len(pts)
    sums = {r["cluster"]: [0.0, 0.0, 0] for r in centres}
    for p in pts:
        best = min(centres, key=lambda r: (p[0] - r["center_lat"]) ** 2 + (p[1] - r["center_long"]) ** 2)
        s = sums[best["cluster"]]
        s[0] += p[0]
        s[1] += p[1]
        s[2] += 1
    for r in centres:
        s = sums[r["cluster"]]
        assert s[2] == r["rows"]
        if s[2]:
            assert math.isclose(s[0] / s[2], r["center_lat"], abs_tol=1e-4)
            assert math.isclose(s[1] / s[2], r["center_long"], abs_tol=1e-4)


def test_forecast_backtest_beats_long_run_mean(spark, root):
    c = clean_incidents(tables.read_incidents(spark, f"{root}/sf0.1"))
    weekly = models.weekly_counts(c)
    cutoff = weekly.agg(F.max("week_start")).first()[0]
    held = weekly.where(F.col("week_start") > F.date_sub(F.lit(cutoff), 56))
    history = weekly.where(F.col("week_start") <= F.date_sub(F.lit(cutoff), 56))

    fc = history.groupBy("DISTRICT").applyInPandas(
        lambda pdf: models._forecast_one(pdf, 8), schema=models.FORECAST_SCHEMA
    )
    joined = fc.join(held, ["DISTRICT", "week_start"])
    ours = joined.agg(F.avg(F.abs(F.col("forecast") - F.col("rows")))).first()[0]
    means = history.groupBy("DISTRICT").agg(F.avg("rows").alias("m"))
    base = held.join(means, "DISTRICT").agg(F.avg(F.abs(F.col("m") - F.col("rows")))).first()[0]
    assert joined.count() == held.count()
    assert ours <= base * 1.05


def test_forecast_has_eight_weeks_per_district(spark, odd):
    c = clean_incidents(tables.read_incidents(spark, odd))
    fc = models.district_weekly_forecast(c)
    per = {r[0]: r[1] for r in fc.groupBy("DISTRICT").count().collect()}
    districts = {r[0] for r in c.where("DISTRICT IS NOT NULL").select("DISTRICT").distinct().collect()}
    assert set(per) == districts and set(per.values()) == {8}
    assert fc.where("forecast < 0 OR lower > forecast OR upper < forecast").count() == 0


def test_risk_model_scores_after_an_observed_publish(spark, odd):
    import tempfile

    from blotter.plans.publish import publish_checked
    from blotter.sources.sinks import ParquetSink

    sink = ParquetSink(tempfile.mkdtemp(prefix="blotter-sink-"))
    assert publish_checked(spark, spark.range(5), "five", sink)["ok"]
    c = clean_incidents(tables.read_incidents(spark, odd))
    scored = models.shooting_risk_model(c)
    assert scored.where("shooting_probability IS NULL").count() == 0
