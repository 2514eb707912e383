"""Jobs over the demand topic as a table: decoding, the history store and stream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.functions import codec
from hourcast.operators import messages as M
from hourcast.plans.trips import DENSE_PANEL_SQL, panel
from hourcast.session import cut_lineage, path_exists, warehouse
from hourcast.sources import tables


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.parse_messages(tables.spread(tables.read_messages(spark, data_dir)))


def accepted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accepted(M.decode_messages(tables.spread(tables.read_messages(spark, data_dir))))


def decode_messages(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Every raw message parsed into typed fields, or named with why it is rejected.

    Rejected messages are written, with offsets, reason and the raw value,
    to a rejects table so that a bad message never stops a consumer.
    """
    parsed = parsed_messages(spark, data_dir)
    cols = ["kafka_partition", "kafka_offset", "published_at", "zone_id", "pickup_hour", "trip_count", "reason"]
    if not write:
        return parsed.select(*cols)
    # The topic is parsed once into the decoded table; the rejects table is read from it.
    out = f"{warehouse(spark, data_dir)}/messages"
    parsed.select(*cols, "topic", "value").write.mode("overwrite").parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    decoded.filter(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "published_at", "value", "reason"
    ).write.mode("overwrite").parquet(f"{out}/rejects")
    return decoded.select(*cols)


def history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted count per zone-hour over the whole topic (the batch form of ingestion)."""
    return M.latest_counts(accepted_messages(spark, data_dir))


def stream_hourly_summary_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: zones reported and total, mean, sample std and peak of their latest counts."""
    return M.hourly_summary(history_store(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages that arrived after their week's drift window closed."""
    return M.late_messages(accepted_messages(spark, data_dir))


def recover_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs rejected messages whose numbers were sent as text, and merges their counts into the history store.

    The repaired store is written beside the streamed one and derived from the topic each time, so a rerun
    repeats it. Messages that cannot be repaired stay in quarantine with their reason.
    """
    # The topic is parsed once; only rejected messages keep their text.
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    parsed = cut_lineage(parsed_messages(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "published_at", value, *M.KEY, "trip_count", "reason"))
    found = cut_lineage(M.recover_rejects(parsed))
    out = f"{warehouse(spark, data_dir)}/history_store/repaired"
    applied = found.filter(F.col("outcome") == "applied").select(*M.KEY, F.col("trip_count").alias("repaired"), F.col("published_at").alias("repaired_at"))
    store = M.latest_counts(M.accepted(parsed)).join(applied, M.KEY, "full").select(
        *M.KEY, F.coalesce("repaired", "trip_count").alias("trip_count"), F.coalesce("repaired_at", "published_at").alias("published_at"))
    store.write.mode("overwrite").parquet(f"{out}/counts")
    found.filter(F.col("outcome") == "unrecoverable").select("kafka_partition", "kafka_offset", "published_at", "value", "reason").write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    return found.drop("published_at", "value")


def message_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hours whose reported count was revised, with the first and final count."""
    return M.message_revisions(accepted_messages(spark, data_dir))


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes per publication day and decode outcome."""
    return M.message_quality_report(parsed_messages(spark, data_dir))


def week_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday window and calendar-year / ISO-week key of every event hour on the stream."""
    return M.week_keys(accepted_messages(spark, data_dir))


def stream_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hours missing from the dense stream, with the rejected messages that named them."""
    return M.stream_gaps(parsed_messages(spark, data_dir))


def export_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history store as (key, value) rows for an online key-value store."""
    return M.export_key_values(history_store(spark, data_dir))


def stream_vs_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream counts against the trip panel for each zone-hour of the stream period."""
    return M.reconcile(history_store(spark, data_dir), panel(spark, data_dir))


def compact_history_store(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00",
                          ttl_days: int = C.HISTORY_TTL_DAYS) -> DataFrame:
    """Rewrites the store as of ``as_of``: latest count per zone-hour, expired entries dropped.

    Each compaction goes to a new numbered version folder; readers take the
    newest version that holds a ``_SUCCESS`` marker, so they switch only
    after the write has completed.
    """
    store = M.store_as_of(accepted_messages(spark, data_dir), as_of, ttl_days)
    root = f"{warehouse(spark, data_dir)}/history_store/compacted"
    version = next_version(spark, root)
    store.write.mode("errorifexists").parquet(f"{root}/v{version:06d}")
    return read_latest_version(spark, root)


def next_version(spark: SparkSession, root: str) -> int:
    from hourcast.session import list_dirs

    versions = [int(n[1:]) for n in list_dirs(spark, root) if n.startswith("v") and n[1:].isdigit()]
    return max(versions, default=0) + 1


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Newest completed version folder under ``root``."""
    from hourcast.session import list_dirs

    done = [n for n in list_dirs(spark, root) if path_exists(spark, f"{root}/{n}/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"no completed version under {root}")
    return spark.read.parquet(f"{root}/{max(done)}")


def publish_messages(spark: SparkSession, data_dir: str, stream_start: str = C.STREAM_START) -> DataFrame:
    """Stream split of the panel as compact JSON messages numbered in (hour, zone) order.

    ``seq`` comes from the position on the dense grid (hours since the first
    stream hour times zones, plus the zone offset), so numbering needs no
    global sort.  The messages are written as time-ordered JSON-lines files,
    one folder per day, carrying no key.
    """
    from hourcast.functions.time import hour_index

    p = panel(spark, data_dir).filter(F.col(C.BUCKET) >= F.lit(stream_start).cast("timestamp_ntz"))
    lo = p.agg(F.min(hour_index(F.col(C.BUCKET))).alias("lo")).first()["lo"]
    n_zones = C.ZONE_MAX - C.ZONE_MIN + 1
    if lo is None:
        return spark.createDataFrame([], "seq bigint, value string")
    seq = (hour_index(F.col(C.BUCKET)) - F.lit(int(lo))) * n_zones + (F.col(C.SERIES) - C.ZONE_MIN) + 1
    msgs = cut_lineage(p.select(seq.cast("long").alias("seq"),
                                codec.encode_message(F.col(C.SERIES), F.col(C.BUCKET), F.col(C.TARGET)).alias("value"),
                                F.col(C.BUCKET).cast("date").alias("event_date")))
    out = f"{warehouse(spark, data_dir)}/topic/zone_demand"
    # One folder per event day; within it one line per message value, in seq order.
    msgs.repartition("event_date").sortWithinPartitions("event_date", "seq").select("event_date", "value").write.mode(
        "overwrite").partitionBy("event_date").text(out)
    return msgs.select("seq", "value")


# Reference SQL (DuckDB dialect, tables registered as views under their names).

DECODED_MESSAGES_SQL = r"""
WITH raw AS (
  SELECT kafka_partition, kafka_offset, published_at, value,
    CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
  FROM demand_messages
),
j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc FROM raw
),
f AS (
  SELECT *, json_type(doc, '$.zone_id') AS zt, json_type(doc, '$.pickup_hour') AS tt,
    json_type(doc, '$.trip_count') AS nt, doc ->> '$.pickup_hour' AS ttext
  FROM j
),
p AS (
  SELECT *,
    CASE WHEN zt IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.zone_id' AS BIGINT) END AS z,
    CASE WHEN nt IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.trip_count' AS BIGINT) END AS n,
    CASE WHEN tt = 'VARCHAR' AND regexp_full_match(ttext, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      THEN try_cast(replace(ttext, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM f
),
r AS (
  SELECT *, CASE
    WHEN doc IS NULL THEN 'malformed'
    WHEN zt IS NULL OR tt IS NULL OR nt IS NULL OR zt = 'NULL' OR tt = 'NULL' OR nt = 'NULL' THEN 'missing_field'
    WHEN zt NOT IN ('BIGINT', 'UBIGINT') OR nt NOT IN ('BIGINT', 'UBIGINT') OR tt <> 'VARCHAR' THEN 'bad_type'
    WHEN ts IS NULL THEN 'bad_time'
    WHEN z NOT BETWEEN 1 AND 263 OR n < 0 THEN 'out_of_range'
  END AS reason
  FROM p
)
SELECT kafka_partition, kafka_offset, published_at,
  CASE WHEN reason IS NULL THEN z::INTEGER END AS zone_id,
  CASE WHEN reason IS NULL THEN ts END AS pickup_hour,
  CASE WHEN reason IS NULL THEN n END AS trip_count, reason,
  value, CASE WHEN doc IS NOT NULL AND zt IN ('BIGINT', 'UBIGINT') THEN z END AS named_zone,
  CASE WHEN doc IS NOT NULL AND tt = 'VARCHAR' THEN ttext END AS named_hour
FROM r
"""

DECODE_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, published_at, zone_id, pickup_hour, trip_count, reason
FROM ({DECODED_MESSAGES_SQL}) d
"""

ACCEPTED_SQL = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) d WHERE reason IS NULL"

HISTORY_STORE_SQL = f"""
SELECT zone_id, pickup_hour, arg_max(trip_count, (published_at, kafka_partition, kafka_offset)) AS trip_count,
  max(published_at) AS published_at, count(*)::BIGINT AS messages
FROM ({ACCEPTED_SQL}) a GROUP BY zone_id, pickup_hour
"""

STREAM_HOURLY_SUMMARY_SQL = f"""
SELECT pickup_hour, count(*)::BIGINT AS zones, sum(trip_count)::BIGINT AS total_demand,
  avg(trip_count) AS avg_demand, stddev_samp(trip_count) AS std_demand, max(trip_count)::BIGINT AS peak_demand
FROM ({HISTORY_STORE_SQL}) s GROUP BY pickup_hour
"""

_WEEK_START = "(date_trunc('week', pickup_hour))"

LATE_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, zone_id, pickup_hour, trip_count, published_at,
  {_WEEK_START}::DATE AS week_start,
  date_diff('minute', {_WEEK_START} + INTERVAL 7 DAY + INTERVAL 1 HOUR, published_at)::BIGINT AS delay_minutes
FROM ({ACCEPTED_SQL}) a
WHERE published_at >= {_WEEK_START} + INTERVAL 7 DAY + INTERVAL 1 HOUR
"""

MESSAGE_REVISIONS_SQL = f"""
SELECT zone_id, pickup_hour, arg_min(trip_count, (published_at, kafka_partition, kafka_offset)) AS first_count,
  arg_max(trip_count, (published_at, kafka_partition, kafka_offset)) AS last_count,
  count(DISTINCT trip_count)::BIGINT AS counts, count(*)::BIGINT AS messages
FROM ({ACCEPTED_SQL}) a GROUP BY zone_id, pickup_hour
HAVING count(DISTINCT trip_count) >= 2
"""

MESSAGE_QUALITY_REPORT_SQL = f"""
SELECT published_at::DATE AS publish_date, coalesce(reason, 'accepted') AS outcome, count(*)::BIGINT AS messages,
  coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
FROM ({DECODED_MESSAGES_SQL}) d GROUP BY ALL
"""

WEEK_KEY_SQL = f"""
SELECT DISTINCT pickup_hour, {_WEEK_START}::DATE AS week_start, {_WEEK_START} + INTERVAL 7 DAY AS week_end,
  year(pickup_hour)::INTEGER AS ref_year, weekofyear(pickup_hour)::INTEGER AS ref_week
FROM ({ACCEPTED_SQL}) a
"""

STREAM_GAPS_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
a AS (SELECT * FROM d WHERE reason IS NULL),
hours AS (SELECT unnest(generate_series(min(pickup_hour), max(pickup_hour), INTERVAL 1 HOUR)) AS pickup_hour FROM a),
zones AS (SELECT DISTINCT zone_id FROM a),
grid AS (SELECT zone_id, pickup_hour FROM zones CROSS JOIN hours),
rej AS (
  SELECT named_zone::INTEGER AS zone_id, strptime(named_hour, '%Y-%m-%dT%H:%M:%S') AS pickup_hour, count(*) AS n
  FROM d WHERE reason IS NOT NULL AND named_zone BETWEEN 1 AND 263
    AND regexp_full_match(named_hour, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(named_hour, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  GROUP BY ALL
)
SELECT g.zone_id, g.pickup_hour, coalesce(rej.n, 0)::BIGINT AS rejected
FROM grid g
LEFT JOIN rej ON rej.zone_id = g.zone_id AND rej.pickup_hour = g.pickup_hour
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.zone_id = g.zone_id AND a.pickup_hour = g.pickup_hour)
"""

EXPORT_KEY_VALUES_SQL = f"""
SELECT 'zone:' || zone_id::VARCHAR || ':' || strftime(pickup_hour, '%Y-%m-%dT%H:%M:%S') AS key, trip_count AS value
FROM ({HISTORY_STORE_SQL}) s
"""

COMPACT_HISTORY_STORE_SQL = f"""
SELECT zone_id, pickup_hour, trip_count, published_at FROM (
  SELECT zone_id, pickup_hour, arg_max(trip_count, (published_at, kafka_partition, kafka_offset)) AS trip_count,
    max(published_at) AS published_at
  FROM ({ACCEPTED_SQL}) a WHERE published_at <= TIMESTAMP '2026-01-01 00:00:00' GROUP BY ALL
) s WHERE published_at > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 8 DAY
"""

STREAM_VS_BATCH_RECONCILIATION_SQL = f"""
WITH s AS ({HISTORY_STORE_SQL}),
p AS (SELECT PULocationID AS zone_id, pickup_hour, trip_count FROM ({DENSE_PANEL_SQL}) x
      WHERE pickup_hour >= TIMESTAMP '2025-07-01' AND PULocationID IN (SELECT zone_id FROM s))
SELECT coalesce(p.zone_id, s.zone_id) AS zone_id, coalesce(p.pickup_hour, s.pickup_hour) AS pickup_hour,
  p.trip_count AS panel_count, s.trip_count AS stream_count, s.trip_count - p.trip_count AS diff
FROM p FULL OUTER JOIN s ON p.zone_id = s.zone_id AND p.pickup_hour = s.pickup_hour
"""

PUBLISH_MESSAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY pickup_hour, PULocationID)::BIGINT AS seq,
  '{{"zone_id":' || PULocationID || ',"pickup_hour":"' || strftime(pickup_hour, '%Y-%m-%dT%H:%M:%S')
  || '","trip_count":' || trip_count || '}}' AS value
FROM ({DENSE_PANEL_SQL}) p WHERE pickup_hour >= TIMESTAMP '2025-07-01'
"""

RECOVER_REJECTS_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
rejected AS (
  SELECT *, CASE WHEN reason <> 'malformed' THEN decode(value)::JSON END AS doc FROM d WHERE reason IS NOT NULL
),
numbers AS (
  SELECT *, doc ->> '$.pickup_hour' AS t,
    CASE WHEN json_type(doc, '$.zone_id') IN ('BIGINT', 'UBIGINT') OR json_type(doc, '$.zone_id') = 'VARCHAR'
      AND regexp_full_match(doc ->> '$.zone_id', '[0-9]+') THEN try_cast(doc ->> '$.zone_id' AS BIGINT) END AS z,
    CASE WHEN json_type(doc, '$.trip_count') IN ('BIGINT', 'UBIGINT') OR json_type(doc, '$.trip_count') = 'VARCHAR'
      AND regexp_full_match(doc ->> '$.trip_count', '[0-9]+') THEN try_cast(doc ->> '$.trip_count' AS BIGINT) END AS n
  FROM rejected
),
timed AS (
  SELECT *, CASE WHEN json_type(doc, '$.pickup_hour') = 'VARCHAR'
      AND regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
    THEN try_cast(replace(t, 'T', ' ') AS TIMESTAMP) END AS ts FROM numbers
),
again AS (
  SELECT kafka_partition, kafka_offset, published_at, reason, coalesce(z BETWEEN 1 AND 263 AND n >= 0 AND ts IS NOT NULL, false) AS good,
    CASE WHEN good THEN z::INTEGER END AS zone_id, CASE WHEN good THEN ts END AS pickup_hour, CASE WHEN good THEN n END AS trip_count
  FROM timed
),
candidates AS (
  SELECT zone_id, pickup_hour, published_at, kafka_partition, kafka_offset FROM d WHERE reason IS NULL
  UNION ALL SELECT zone_id, pickup_hour, published_at, kafka_partition, kafka_offset FROM again WHERE good
),
winners AS (SELECT zone_id, pickup_hour, max((published_at, kafka_partition, kafka_offset)) AS last FROM candidates GROUP BY ALL)
SELECT a.kafka_partition, a.kafka_offset, a.reason,
  CASE WHEN NOT good THEN 'unrecoverable' WHEN last = (a.published_at, a.kafka_partition, a.kafka_offset) THEN 'applied' ELSE 'superseded' END AS outcome,
  a.zone_id, a.pickup_hour, a.trip_count, s.trip_count AS old_count
FROM again a LEFT JOIN winners USING (zone_id, pickup_hour) LEFT JOIN ({HISTORY_STORE_SQL}) s USING (zone_id, pickup_hour)
"""
