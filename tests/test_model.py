"""The boosted-tree model on a synthetic seasonal panel: it beats the naive forecasts, and saving and
loading a model keeps its predictions."""

import datetime as dt
import tempfile
import threading

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from hourcast.config import BoostingParams
from hourcast.functions.time import add_hours
from hourcast.operators import evaluate as EV
from hourcast.operators import features as FE
from hourcast.operators import model as MD
from hourcast.operators import profiles as PR


@pytest.fixture(scope="module")
def seasonal_rows(spark):
    """Eight series over 16 weeks from a Monday: daily cycle, weekend dip, level shift from week 9.

    Counts are made up for the test by a fixed rule with hash noise.
    """
    start = dt.datetime(2025, 1, 6)
    t = F.floor(F.col("id") / 8)
    k = F.col("id") % 8
    weekend = F.when(t % 168 >= 120, F.lit(0.7)).otherwise(F.lit(1.0))
    shift = F.when(t >= 8 * 168, F.lit(1.5)).otherwise(F.lit(1.0))
    level = (F.lit(20) + 5 * k) * (F.lit(1.0) + 0.5 * F.sin(2 * 3.141592653589793 * t / 24)) * weekend * shift
    noise = F.pmod(F.xxhash64(k, t), F.lit(11)) - 5
    panel = (
        spark.range(8 * 2688)
        .select(
            add_hours(F.lit(start).cast("timestamp_ntz"), t).alias("pickup_hour"),
            (k + 1).cast("int").alias("PULocationID"),
            F.greatest(F.round(level) + noise, F.lit(0)).cast("long").alias("trip_count"),
        )
    )
    feats = FE.build_features(panel).filter(F.col("pickup_hour") < F.lit("2025-03-03").cast("timestamp_ntz"))
    rows = PR.training_sets(feats, "2025-02-17 00:00:00")
    return rows.cache()


def test_model_beats_naive_forecasts(spark, seasonal_rows):
    train = seasonal_rows.filter("split = 'train'")
    val = seasonal_rows.filter("split = 'validation'")
    model = MD.fit_pipeline(train, BoostingParams(), trees=20)
    pred = MD.predict(model, val)
    y = F.col("trip_count")
    r = pred.agg(EV.rmse(y, F.col("prediction")).alias("m"),
                 *[EV.rmse(y, F.col(f"lag_{n}h")).alias(f"l{n}") for n in (1, 24, 168)]).first()
    assert r.m < min(r.l1, r.l24, r.l168)


def test_saved_model_predicts_the_same(spark, seasonal_rows):
    train = seasonal_rows.filter("split = 'train'")
    model = MD.fit_pipeline(train, BoostingParams(), trees=5)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.save(path)
    loaded = PipelineModel.load(path)
    a = MD.predict(model, seasonal_rows).select("pickup_hour", "PULocationID", "prediction")
    b = MD.predict(loaded, seasonal_rows).select("pickup_hour", "PULocationID", F.col("prediction").alias("p2"))
    diff = a.join(b, ["pickup_hour", "PULocationID"]).agg(F.max(F.abs(F.col("prediction") - F.col("p2")))).first()[0]
    assert diff == 0.0
