"""Late requests, tables stored as folders, long run logs, uneven partitions, restarts and odd input."""

import datetime
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from hourcast.functions import codec
from hourcast.operators import model as MD
from hourcast.sources import registry


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_first_trees_predict_like_a_smaller_fit(spark):
    rows = spark.range(300).select((F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("label"))
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    def fit(trees):
        return PipelineModel(stages=[VectorAssembler(inputCols=["a"], outputCol="f"),
                                     GBTRegressor(featuresCol="f", maxIter=trees, maxDepth=2, seed=1).fit(
                                         VectorAssembler(inputCols=["a"], outputCol="f").transform(rows))])

    cut = MD.first_trees(fit(6), 2)
    both = [[r.prediction for r in m.transform(rows).collect()] for m in (cut, fit(2))]
    assert both[0] == both[1]
    folder = scratch()
    registry.cache_model(folder, "cut", cut)
    assert registry.cached_model(spark, folder, "cut") is not None
    assert registry.cached_model(spark, folder, "other") is None


def test_text_after_a_json_value_is_malformed(spark):
    # Made-up values.
    good, bad = ['{"a": 1}', ' {"a": 1} ', "[1]"], ['{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1}],[1', "", "{"]
    rows = spark.createDataFrame([(v.encode(), v in good) for v in good + bad], "value binary, good boolean")
    got = rows.select("good", codec.json_document(F.col("value")).isNotNull().alias("parsed")).collect()
    assert all(r.good == r.parsed for r in got)
