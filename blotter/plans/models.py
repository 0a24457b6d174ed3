"""Learned models: shooting risk per incident row and weekly district forecasts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.columns import calendar_date
from blotter.operators.aggregates import fill_date_gaps
from blotter.session import new_work_dir

RISK_CATEGORICAL = ["OFFENSE_CODE_GROUP", "DISTRICT", "DAY_OF_WEEK", "HOUR", "place"]


def _risk_features(c: DataFrame, cell_degrees: float) -> DataFrame:
    """Model inputs: category, district, weekday, hour and a coarse map cell as text."""
    place = F.when(
        F.col("Lat").isNotNull() & F.col("Long").isNotNull(),
        F.format_string(
            "%d:%d",
            F.floor(F.col("Lat") / cell_degrees).cast("long"),
            F.floor(F.col("Long") / cell_degrees).cast("long"),
        ),
    )
    return c.select(
        "*",
        F.coalesce(F.col("OFFENSE_CODE_GROUP"), F.lit("<none>")).alias("_f_OFFENSE_CODE_GROUP"),
        F.coalesce(F.col("DISTRICT"), F.lit("<none>")).alias("_f_DISTRICT"),
        F.col("DAY_OF_WEEK").alias("_f_DAY_OF_WEEK"),
        F.col("HOUR").cast("string").alias("_f_HOUR"),
        F.coalesce(place, F.lit("<none>")).alias("_f_place"),
        (F.col("SHOOTING") == "Y").cast("double").alias("_label"),
    )


def fit_shooting_risk(
    c: DataFrame, cell_degrees: float = 0.02, reg: float = 0.01, model_dir: str | None = None
):
    """Fit a logistic regression of SHOOTING = 'Y' on one-hot category, district,
    weekday, hour and map cell.  Returns the fitted Spark ML pipeline model.

    Categories unseen in training fall into an extra bucket, so scoring
    new rows never fails.  The fitted pipeline is saved under
    ``model_dir`` (by default a new folder under the shared folder) and
    loaded back, so the model used for scoring is the stored artifact and
    carries no training summary.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    cols = [f"_f_{n}" for n in RISK_CATEGORICAL]
    idx = [f"{c_}_idx" for c_ in cols]
    vec = [f"{c_}_vec" for c_ in cols]
    stages = [
        StringIndexer(inputCols=cols, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec, outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", regParam=reg, elasticNetParam=0.0, maxIter=50
        ),
    ]
    fitted = Pipeline(stages=stages).fit(_risk_features(c, cell_degrees))
    path = f"{model_dir or new_work_dir(c.sparkSession, 'risk-model')}/pipeline"
    fitted.write().overwrite().save(path)
    return PipelineModel.load(path)


def score_shooting_risk(model, c: DataFrame, cell_degrees: float = 0.02) -> DataFrame:
    """Every row's incident number, inputs, label and modelled shooting probability."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_risk_features(c, cell_degrees))
    return scored.select(
        "INCIDENT_NUMBER",
        "OFFENSE_CODE_GROUP",
        "DISTRICT",
        "DAY_OF_WEEK",
        "HOUR",
        "Lat",
        "Long",
        (F.col("SHOOTING") == "Y").alias("shooting"),
        vector_to_array("probability")[1].alias("shooting_probability"),
    )


def shooting_risk_model(c: DataFrame, cell_degrees: float = 0.02) -> DataFrame:
    """Fit the shooting-risk model on all rows and score every row."""
    model = fit_shooting_risk(c, cell_degrees)
    return score_shooting_risk(model, c, cell_degrees)


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("DISTRICT", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("method", T.StringType()),
    ]
)


def weekly_counts(c: DataFrame) -> DataFrame:
    """Rows per district and week (weeks start on Monday), complete weeks only.

    Each district's weeks run from its first rows to the last week that the
    whole table covers to its end; weeks without rows count 0.
    """
    rows = c.where(F.col("DISTRICT").isNotNull()).select(
        "DISTRICT", calendar_date("OCCURRED_ON_DATE").alias("d")
    )
    # One row per district and week, checkpointed so the last-day lookup
    # below does not scan the incidents again.
    counts = (
        rows.groupBy("DISTRICT", F.to_date(F.date_trunc("week", "d")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("d").alias("_last_day"))
        .checkpoint(eager=True)
    )
    last_day = counts.agg(F.max("_last_day")).scalar()
    last_week = F.to_date(F.date_trunc("week", F.date_sub(F.lit(last_day).cast("date"), 6)))
    ends = counts.select("DISTRICT", last_week.alias("week_start"), F.lit(0).cast("long").alias("rows")).distinct()
    counts = counts.drop("_last_day").union(ends).groupBy("DISTRICT", "week_start").agg(F.sum("rows").alias("rows"))
    weeks = fill_date_gaps(counts, ["DISTRICT"], "week_start", "rows", step_days=7)
    return weeks.where(F.date_add("week_start", 6) <= last_day)


def _candidate_forecasts(hist, horizon: int) -> dict:
    """Level forecasts of the simple candidate methods from a history ``hist``."""
    import numpy as np

    out = {"mean_all": float(hist.mean())}
    for w in (52, 26, 8):
        if len(hist) >= w:
            out[f"mean_{w}w"] = float(hist[-w:].mean())
    for a in (0.1, 0.2):
        level = float(hist[0])
        for v in hist[1:]:
            level = a * float(v) + (1 - a) * level
        out[f"ses_{a}"] = level
    if len(hist) >= 26:
        x = np.arange(26, dtype=float)
        slope, icept = np.polyfit(x, hist[-26:], 1)
        # Damped trend: the slope halves every week ahead.
        damp = sum(0.5 ** (h - 1) for h in range(1, horizon + 1)) / horizon
        out["damped_trend"] = float(icept + slope * 25 + slope * damp)
    return {k: np.full(horizon, max(v, 0.0)) for k, v in out.items()}


def _forecast_one(
    pdf: pd.DataFrame, horizon: int, backtests: int = 4, min_history: int = 26
) -> pd.DataFrame:
    """Forecast one district's weekly counts ``horizon`` weeks ahead.

    Candidate methods (long-run mean, recent means, exponential smoothing,
    damped trend) are scored by rolling-origin backtests over the last
    ``backtests`` windows of ``horizon`` weeks; the one with the lowest
    mean absolute error makes the forecast.  The band is +/- 1.96
    standard deviations of the winner's backtest errors.
    """
    import numpy as np

    cols = [f.name for f in FORECAST_SCHEMA.fields]
    if pdf.empty:
        return pd.DataFrame(columns=cols)
    pdf = pdf.sort_values("week_start")
    y = pdf["rows"].to_numpy(dtype=float)
    district = pdf["DISTRICT"].iloc[0]
    last = pd.Timestamp(pdf["week_start"].iloc[-1])
    errors: dict[str, list] = {}
    for b in range(backtests, 0, -1):
        cut = len(y) - b * horizon
        if cut < min_history:
            continue
        actual = y[cut : cut + horizon]
        for name, pred in _candidate_forecasts(y[:cut], horizon).items():
            errors.setdefault(name, []).append(pred[: len(actual)] - actual)
    final = _candidate_forecasts(y, horizon)
    if errors:
        scores = {k: float(np.mean(np.abs(np.concatenate(v)))) for k, v in errors.items() if k in final}
        method = min(scores, key=lambda k: (scores[k], k))
        sd = float(np.std(np.concatenate(errors[method])))
    else:
        method, sd = "mean_all", float(y.std()) if len(y) > 1 else 0.0
    pred = final[method]
    rows = [
        (
            district,
            (last + pd.Timedelta(weeks=h)).date(),
            h,
            float(pred[h - 1]),
            max(float(pred[h - 1]) - 1.96 * sd, 0.0),
            float(pred[h - 1]) + 1.96 * sd,
            method,
        )
        for h in range(1, horizon + 1)
    ]
    return pd.DataFrame(rows, columns=cols)


def district_weekly_forecast(c: DataFrame, horizon: int = 8) -> DataFrame:
    """Forecast each district's weekly rows for the next ``horizon`` weeks.

    Weekly counts are aggregated in Spark; each district's short weekly
    series (one row per week) is then fitted in pandas, one task per
    district.
    """
    weekly = weekly_counts(c)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return _forecast_one(pdf, horizon)

    return weekly.groupBy("DISTRICT").applyInPandas(fit, schema=FORECAST_SCHEMA)
