"""Model lifecycle jobs: run history, promotion gate, snapshots and the history backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.functions.time import ntz
from hourcast.operators import lifecycle as L
from hourcast.plans.features import DRIFT_BASELINE_SQL, drift_baseline, seasonal_profile
from hourcast.plans.trips import DENSE_PANEL_SQL, panel
from hourcast.session import cut_lineage, list_dirs, path_exists, warehouse
from hourcast.sources import tables


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged runs in start order with their validation RMSE."""
    return L.run_history(tables.read_runs(spark, data_dir))


def promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The promotion gate replayed over the run log: champion before each run and the outcome."""
    return L.promotion_decisions(tables.read_runs(spark, data_dir))


def current_champion(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Validation RMSE of the champion at ``as_of``, or infinity when none was promoted."""
    return L.current_champion(tables.read_runs(spark, data_dir), as_of)


def snapshot_root(spark: SparkSession, data_dir: str) -> str:
    return f"{warehouse(spark, data_dir)}/snapshots"


def published_folder(spark: SparkSession, root: str, copy: str) -> str | None:
    """Folder of the newest published version of a copy ('original' or 'current'), or None."""
    if not path_exists(spark, f"{root}/published"):
        return None
    known = spark.read.schema("copy string, version int").parquet(f"{root}/published")
    newest = known.filter(F.col("copy") == copy).agg(F.max("version").alias("v")).first()["v"]
    return None if newest is None else f"{root}/v{newest:06d}"


def publish_snapshots(spark: SparkSession, root: str, copy: str, frames: dict[str, DataFrame]) -> str:
    """Writes the frames to a folder of their own, then makes it the newest version of ``copy``.

    Readers find a version by its row in ``published``, which is written last. A stop at any earlier
    point leaves them with the version before, so baseline and profile always belong together.
    """
    version = max((int(n[1:]) for n in list_dirs(spark, root) if n.startswith("v")), default=0) + 1
    folder = f"{root}/v{version:06d}"
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}")
    spark.createDataFrame([(copy, version)], "copy string, version int").coalesce(1).write.mode("append").parquet(
        f"{root}/published")
    return folder


def write_snapshots(spark: SparkSession, root: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Publishes the frames as the 'original' copy, unless there is one, and as the new 'current' copy."""
    original = published_folder(spark, root, "original")
    first = original is None
    if first:
        original = publish_snapshots(spark, root, "original", frames)
        frames = {name: spark.read.parquet(f"{original}/{name}") for name in frames}
    current = publish_snapshots(spark, root, "current", frames)
    rows = [(name, copy, spark.read.parquet(f"{folder}/{name}").count(), written)
            for copy, folder, written in (("original", original, first), ("current", current, True)) for name in frames]
    return spark.createDataFrame(rows, "snapshot string, copy string, rows bigint, written boolean")


def save_reference_snapshots(spark: SparkSession, data_dir: str, cutoff: str = C.VALIDATION_START) -> DataFrame:
    """Saves the drift baseline and seasonal profile of a training run ('original' once, 'current' always)."""
    frames = {"baseline": drift_baseline(spark, data_dir, cutoff), "profile": seasonal_profile(spark, data_dir, cutoff)}
    return write_snapshots(spark, snapshot_root(spark, data_dir), frames)


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The 'current' copy of a snapshot, falling back to 'original'; fails when neither exists."""
    for copy in ("current", "original"):
        folder = published_folder(spark, root, copy)
        if folder is not None:
            return spark.read.parquet(f"{folder}/{name}").withColumn("copy", F.lit(copy))
    raise FileNotFoundError(f"no {name} snapshot under {root}: run save_reference_snapshots first")


def load_reference_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift baseline from its 'current' copy, else its 'original' copy."""
    root = snapshot_root(spark, data_dir)
    if not path_exists(spark, f"{root}/published"):
        save_reference_snapshots(spark, data_dir)
    return read_snapshot(spark, root, "baseline").select(
        "total_demand", "avg_demand", "std_demand", "peak_demand", "copy")


def backfill_store_root(spark: SparkSession, data_dir: str) -> str:
    return f"{warehouse(spark, data_dir)}/history_store/by_date"


STORE_SCHEMA = "zone_id int, pickup_hour timestamp_ntz, trip_count bigint, date date"


def load_into_store(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Loads (zone_id, pickup_hour, trip_count) rows, one for each zone-hour; the last load wins.

    The store holds one copy of each zone-hour, partitioned by date. A load replaces the dates that it
    touches and carries over their stored zone-hours that it lacks; other dates are not read.
    """
    keys = ["date", "zone_id", "pickup_hour"]
    rows = cut_lineage(rows.withColumn("date", F.col("pickup_hour").cast("date")))
    if path_exists(spark, root):
        span = rows.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
        stored = spark.read.schema(STORE_SCHEMA).parquet(root).filter(
            F.col("date").between(F.lit(span["first"]), F.lit(span["last"])))
        touched = stored.join(rows.select("date").distinct(), "date", "left_semi")
        rows = rows.unionByName(cut_lineage(touched.join(rows.select(keys), keys, "left_anti")))
    rows.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "date").parquet(root)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Current store contents: the last loaded value per zone-hour."""
    return spark.read.schema(STORE_SCHEMA).parquet(root).drop("date")


def backfill_history(spark: SparkSession, data_dir: str, start: str = "2025-06-01 00:00:00",
                     end: str = "2026-01-01 00:00:00") -> DataFrame:
    """Loads panel counts for ``[start, end)`` into the history store and returns the store."""
    p = panel(spark, data_dir).filter((F.col(C.BUCKET) >= ntz(start)) & (F.col(C.BUCKET) < ntz(end)))
    rows = p.select(F.col(C.SERIES).alias("zone_id"), F.col(C.BUCKET).alias("pickup_hour"),
                    F.col(C.TARGET).alias("trip_count"))
    root = backfill_store_root(spark, data_dir)
    load_into_store(spark, root, rows)
    return read_store(spark, root)


# Reference SQL (DuckDB dialect, tables registered as views under their names).

RUN_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY started_at, run_id)::BIGINT AS run_order, run_id, run_name, started_at, status,
  trigger_ts, val_rmse
FROM model_runs
"""

_REPLAY_SQL = """
WITH RECURSIVE o AS (
  SELECT row_number() OVER (ORDER BY started_at, run_id) AS i, *,
    status = 'FINISHED' AND val_rmse IS NOT NULL AS candidate
  FROM model_runs {where}
),
chain(i, run_id, run_name, started_at, val_rmse, candidate, champion_rmse, promoted, champ, champ_id, champ_name) AS (
  SELECT i, run_id, run_name, started_at, val_rmse, candidate, NULL::DOUBLE,
    CASE WHEN candidate THEN true END, CASE WHEN candidate THEN val_rmse END,
    CASE WHEN candidate THEN run_id END, CASE WHEN candidate THEN run_name END
  FROM o WHERE i = 1
  UNION ALL
  SELECT o.i, o.run_id, o.run_name, o.started_at, o.val_rmse, o.candidate, c.champ,
    CASE WHEN o.candidate THEN o.val_rmse < 0.95 * coalesce(c.champ, 'inf'::DOUBLE) END,
    CASE WHEN o.candidate AND o.val_rmse < 0.95 * coalesce(c.champ, 'inf'::DOUBLE) THEN o.val_rmse ELSE c.champ END,
    CASE WHEN o.candidate AND o.val_rmse < 0.95 * coalesce(c.champ, 'inf'::DOUBLE) THEN o.run_id ELSE c.champ_id END,
    CASE WHEN o.candidate AND o.val_rmse < 0.95 * coalesce(c.champ, 'inf'::DOUBLE) THEN o.run_name ELSE c.champ_name END
  FROM chain c JOIN o ON o.i = c.i + 1
)
SELECT * FROM chain
"""

PROMOTION_DECISIONS_SQL = f"""
SELECT run_id, started_at, val_rmse, champion_rmse, 0.95 * champion_rmse AS bar, promoted
FROM ({_REPLAY_SQL.format(where='')}) r
"""

CURRENT_CHAMPION_SQL = f"""
SELECT TIMESTAMP '2026-01-01 00:00:00' AS as_of, champ_id AS run_id, champ_name AS run_name,
  coalesce(champ, 'inf'::DOUBLE) AS champion_rmse
FROM (SELECT NULL AS k) one
LEFT JOIN (SELECT * FROM ({_REPLAY_SQL.format(where="WHERE started_at <= TIMESTAMP '2026-01-01 00:00:00'")}) r
           ORDER BY i DESC LIMIT 1) last ON true
"""

BACKFILL_HISTORY_SQL = f"""
SELECT PULocationID AS zone_id, pickup_hour, trip_count FROM ({DENSE_PANEL_SQL}) p
WHERE pickup_hour >= TIMESTAMP '2025-06-01' AND pickup_hour < TIMESTAMP '2026-01-01'
"""

LOAD_REFERENCE_SNAPSHOT_SQL = f"SELECT *, 'current' AS copy FROM ({DRIFT_BASELINE_SQL}) b"
