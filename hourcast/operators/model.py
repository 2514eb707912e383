"""Design matrix, zone encoding and the boosted-tree demand model (Spark ML)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.config import BoostingParams

ZONE_TEXT = "zone_text"
ZONE_INDEX = "zone_index"
NUMERIC_FEATURES = tuple(c for c in C.FEATURE_COLUMNS if c != C.SERIES)
MODEL_INPUTS = (*NUMERIC_FEATURES, ZONE_INDEX)
# The same features with the hour and weekday on a circle in place of the two flags.
CYCLICAL_FEATURES = (*(c for c in NUMERIC_FEATURES if c not in ("is_weekend", "is_rush_hour")),
                     "hour_sin", "hour_cos", "dow_sin", "dow_cos")


def with_zone_text(df: DataFrame, zone_col: str = C.SERIES) -> DataFrame:
    """Adds the zone's decimal text, the category label the encoding is fitted on."""
    return df.withColumn(ZONE_TEXT, F.col(zone_col).cast("string"))


def zone_indexer() -> StringIndexer:
    """Zone encoding: labels sorted as strings; an unseen zone maps to the number of labels."""
    return StringIndexer(inputCol=ZONE_TEXT, outputCol=ZONE_INDEX, stringOrderType="alphabetAsc",
                         handleInvalid="keep")


def fit_zone_encoding(train: DataFrame) -> StringIndexerModel:
    return zone_indexer().fit(with_zone_text(train))


def encoding_table(model: StringIndexerModel) -> DataFrame:
    """The fitted encoding as rows, with a null zone for the index of unseen zones."""
    labels = list(model.labels)
    session = SparkSession.getActiveSession()
    rows = [(int(lab), i) for i, lab in enumerate(labels)] + [(None, len(labels))]
    return session.createDataFrame(rows, "PULocationID int, zone_index int")


def input_columns(df: DataFrame) -> list[str]:
    """The features among the columns of ``df``, of whichever set."""
    return [c for c in dict.fromkeys((*NUMERIC_FEATURES, *CYCLICAL_FEATURES)) if c in df.columns]


def model_input(df: DataFrame) -> DataFrame:
    """Numeric model inputs: flags as 0/1 and a missing profile value as 0.0."""
    cols = []
    for c in input_columns(df):
        v = F.col(c).cast("double")
        if c == "zone_hour_avg":
            v = F.coalesce(v, F.lit(0.0))
        cols.append(v.alias(f"x_{c}"))
    return with_zone_text(df).select("*", *cols)


def assembler(numeric: Sequence[str] = NUMERIC_FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"x_{c}" for c in numeric] + [ZONE_INDEX], outputCol="features",
                           handleInvalid="keep")


def gbt(params: BoostingParams, trees: int, n_categories: int) -> GBTRegressor:
    """Squared-loss boosted trees; the zone index is categorical, so bins cover every zone."""
    return GBTRegressor(
        featuresCol="features", labelCol="label", predictionCol="prediction", lossType="squared",
        maxIter=trees, stepSize=params.learning_rate, maxDepth=params.max_depth,
        subsamplingRate=params.subsample, featureSubsetStrategy=str(params.feature_subsample),
        seed=params.seed, maxBins=max(32, n_categories + 1), cacheNodeIds=False,
    )


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(C.TARGET).cast("double"))


def fit_pipeline(train: DataFrame, params: BoostingParams, trees: int,
                 numeric: Sequence[str] = NUMERIC_FEATURES) -> PipelineModel:
    """Fits encoding, assembly and boosting on the training rows."""
    enc, vectors = fit_zone_encoding(train), assembler(numeric)
    # Boosting reads its input several times before it keeps a copy of its own.
    rows = vectors.transform(enc.transform(with_label(model_input(train)))).select("features", "label").persist()
    try:
        return PipelineModel(stages=[enc, vectors, gbt(params, trees, len(enc.labels) + 1).fit(rows)])
    finally:
        rows.unpersist()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` (unclamped), keeping every input column."""
    out = model.transform(model_input(rows))
    return out.drop("features", ZONE_TEXT, ZONE_INDEX, *[f"x_{c}" for c in input_columns(rows)])


def design_matrix(rows: DataFrame, enc: StringIndexerModel) -> DataFrame:
    """Contract-ordered feature arrays (flags 1.0/0.0, null profile kept null), zone index and label."""
    indexed = enc.transform(with_zone_text(rows))
    feats = [F.col(c).cast("double") for c in NUMERIC_FEATURES] + [F.col(ZONE_INDEX).cast("double")]
    return indexed.select(C.BUCKET, C.SERIES, "split", F.array(*feats).alias("features"),
                          F.col(C.TARGET).cast("double").alias("label"))


def gbt_stage(model: PipelineModel):
    return model.stages[-1]


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Share of split gain per contract feature (the zone reported under its column name)."""
    imp = gbt_stage(model).featureImportances.toArray()
    names = [*NUMERIC_FEATURES, C.SERIES]
    return [(n, float(v)) for n, v in zip(names, imp)]


def first_trees(model: PipelineModel, count: int) -> PipelineModel:
    """The model with only its first ``count`` trees, which are those a smaller fit would have grown."""
    whole = gbt_stage(model)._java_obj
    jvm = SparkSession.active().sparkContext._gateway
    tree_type = jvm.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    trees, weights = jvm.new_array(tree_type, count), jvm.new_array(jvm.jvm.double, count)
    for i, (tree, weight) in enumerate(zip(whole.trees()[:count], whole.treeWeights()[:count])):
        trees[i], weights[i] = tree, weight
    cut = jvm.jvm.org.apache.spark.ml.regression.GBTRegressionModel(whole.uid(), trees, weights, whole.numFeatures())
    whole.copyValues(cut, jvm.jvm.org.apache.spark.ml.param.ParamMap())
    return PipelineModel(stages=[*model.stages[:-1], GBTRegressionModel(cut)])
