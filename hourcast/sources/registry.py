"""Model registry and fitted-model cache kept as folders and Parquet tables.

Layout under a registry root::

    v000001/model      PipelineModel (zone encoding, assembler, trees)
    v000001/profile    seasonal profile saved with the model
    versions/          one appended row per registered version

Versions are numbered 1, 2, ...; the champion is the highest version
registered as promoted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import list_dirs, path_exists

VERSIONS_SCHEMA = "version int, run_name string, trained_until timestamp_ntz, val_rmse double, promoted boolean, " \
                  "registered_at timestamp_ntz"


def versions(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, f"{root}/versions"):
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    return spark.read.schema(VERSIONS_SCHEMA).parquet(f"{root}/versions")


def next_version(spark: SparkSession, root: str) -> int:
    nums = [int(n[1:]) for n in list_dirs(spark, root) if n.startswith("v") and n[1:].isdigit()]
    return max(nums, default=0) + 1


def register(spark: SparkSession, root: str, model: PipelineModel, profile: DataFrame | None, run_name: str,
             trained_until, val_rmse: float | None, promoted: bool) -> str:
    """Saves ``model`` (and its profile) as the next version and records it; returns the version."""
    v = next_version(spark, root)
    folder = f"{root}/v{v:06d}"
    model.save(f"{folder}/model")
    if profile is not None:
        profile.write.mode("errorifexists").parquet(f"{folder}/profile")
    row = [(v, run_name, trained_until, val_rmse, promoted, dt.datetime.now().replace(microsecond=0))]
    spark.createDataFrame(row, VERSIONS_SCHEMA).write.mode("append").parquet(f"{root}/versions")
    return str(v)


def load(root: str, version: str) -> PipelineModel:
    return PipelineModel.load(f"{root}/v{int(version):06d}/model")


def load_profile(spark: SparkSession, root: str, version: str) -> DataFrame | None:
    path = f"{root}/v{int(version):06d}/profile"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest version that is saved in full; its row in the list of versions is written last."""
    newest = versions(spark, root).agg(F.max("version").alias("v")).first()["v"]
    return None if newest is None else str(newest)


def champion(spark: SparkSession, root: str, before=None) -> dict | None:
    """The highest promoted version; with ``before``, among models trained on data before it."""
    v = versions(spark, root).filter(F.col("promoted"))
    if before is not None:
        v = v.filter(F.col("trained_until") < F.lit(before).cast("timestamp_ntz"))
    row = v.orderBy(F.col("version").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def cached_model(spark: SparkSession, cache_root: str, key: str) -> PipelineModel | None:
    path = f"{cache_root}/{key}/model"
    if path_exists(spark, f"{cache_root}/{key}/complete/_SUCCESS"):
        return PipelineModel.load(path)
    return None


def cache_model(cache_root: str, key: str, model: PipelineModel) -> None:
    """Saves a fitted model, and a mark that it is complete once all of it is written."""
    model.write().overwrite().save(f"{cache_root}/{key}/model")
    SparkSession.active().range(1).write.mode("overwrite").parquet(f"{cache_root}/{key}/complete")
