"""Demand messages: decoding, the latest-count history store and stream reports.

A message reports the trip count of one zone for one hour.  Redeliveries
repeat a message; revisions send a new count for the same zone-hour later.
The truth for a zone-hour is the accepted message published last, ties
broken by the higher partition and then the higher offset, which makes
every result independent of arrival order and replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.functions import codec
from hourcast.functions.time import (add_days, add_hours, hour_index, ntz, week_start_date, week_start_ts,
                                     whole_minutes_between)

KEY = ["zone_id", "pickup_hour"]


def publication_order() -> Column:
    """Total order of messages by publication: time, then partition, then offset."""
    return F.struct("published_at", "kafka_partition", "kafka_offset")


def parse_messages(msgs: DataFrame, numbers_as_text: bool = False) -> DataFrame:
    """Raw messages with the decode result and what each message names.

    Adds ``zone_id``, ``pickup_hour``, ``trip_count``, ``reason`` (null when
    accepted), and ``named_zone`` / ``named_hour``: the JSON-integer zone and
    the pickup_hour text a message carries even when it is rejected.

    With ``numbers_as_text``, zones and counts sent as text of digits are read as numbers instead of rejected.

    The whole decode is one expression whose stages are bound to lambda
    variables (``transform`` over a one-element array), so the JSON text is
    parsed once per row.
    """
    def number(field: Column) -> Column:
        whole = codec.json_integer(field)
        return F.coalesce(whole, codec.json_digits(field)) if numbers_as_text else whole

    docs = F.array(codec.json_document(F.col("value")))
    fields = F.transform(docs, lambda d: F.struct(
        codec.is_json_object(d).alias("obj"),
        codec.json_field(d, "zone_id").alias("z"),
        codec.json_field(d, "pickup_hour").alias("t"),
        codec.json_field(d, "trip_count").alias("n"),
    ))
    typed = F.transform(fields, lambda f: F.struct(
        f["obj"].alias("obj"),
        (codec.is_missing(f["z"]) | codec.is_missing(f["t"]) | codec.is_missing(f["n"])).alias("missing"),
        (number(f["z"]).isNotNull() & number(f["n"]).isNotNull() & codec.is_json_string(f["t"])).alias("typed"),
        number(f["z"]).alias("zone"),
        number(f["n"]).alias("count"),
        codec.json_string(f["t"]).alias("text"),
    ))
    decided = F.transform(typed, lambda r: F.struct(
        r["obj"].alias("obj"), r["zone"].alias("zone"), r["count"].alias("count"), r["text"].alias("text"),
        codec.parse_local_time(r["text"], codec.MESSAGE_TIME_PATTERN).alias("ts"),
        r["missing"].alias("missing"), r["typed"].alias("typed"),
    ))
    verdicts = F.transform(decided, lambda r: F.struct(
        F.when(~r["obj"], F.lit("malformed"))
        .when(r["missing"], F.lit("missing_field"))
        .when(~r["typed"], F.lit("bad_type"))
        .when(r["ts"].isNull(), F.lit("bad_time"))
        .when(~codec.zone_in_domain(r["zone"]) | (r["count"] < 0), F.lit("out_of_range"))
        .alias("reason"),
        r["obj"].alias("__obj"), r["zone"].alias("__zone"), r["count"].alias("__count"),
        r["text"].alias("__text"), r["ts"].alias("__ts"),
    ))
    # The one-element array is unpacked by a generator: filters on its columns stay above it, so
    # the text is parsed once and after any repartition of the raw rows.
    step = msgs.select(*[F.col(c) for c in msgs.columns], F.inline_outer(verdicts))
    ok = F.col("reason").isNull()
    return step.select(
        *[F.col(c) for c in msgs.columns],
        F.when(ok, F.col("__zone").cast("int")).alias("zone_id"),
        F.when(ok, F.col("__ts")).alias("pickup_hour"),
        F.when(ok, F.col("__count")).alias("trip_count"),
        "reason",
        F.when(F.col("__obj"), F.col("__zone")).alias("named_zone"),
        F.when(F.col("__obj"), F.col("__text")).alias("named_hour"),
    )


def decode_messages(msgs: DataFrame) -> DataFrame:
    """One row per message: typed fields when accepted, else the rejection reason."""
    return parse_messages(msgs).select(
        "kafka_partition", "kafka_offset", "published_at", "zone_id", "pickup_hour", "trip_count", "reason"
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull())


def latest_counts(acc: DataFrame, with_messages: bool = True) -> DataFrame:
    """The history store: latest published accepted count per zone-hour.

    A hash aggregation on (zone, hour) with partial aggregation; each key
    holds the few copies and revisions of one zone-hour, so a hot zone is
    spread over its hours.
    """
    aggs = [
        F.max_by(F.struct("trip_count", "published_at"), publication_order()).alias("__last"),
    ]
    if with_messages:
        aggs.append(F.count(F.lit(1)).alias("messages"))
    out = acc.groupBy(*KEY).agg(*aggs)
    cols = [*KEY, F.col("__last.trip_count").alias("trip_count"), F.col("__last.published_at").alias("published_at")]
    if with_messages:
        cols.append("messages")
    return out.select(*cols)


def visibility(acc: DataFrame, ttl_days: int = C.HISTORY_TTL_DAYS) -> DataFrame:
    """Accepted messages with the interval during which each is the store's value.

    A message is what the store returns for its zone-hour from its
    publication until the next publication for that zone-hour, and at most
    ``ttl_days`` after it was written.  A point-in-time lookup then needs a
    single matching row per key instead of an aggregation over every copy
    and revision; the window runs per zone-hour, a handful of rows each.
    """
    w = Window.partitionBy(*KEY).orderBy("published_at", "kafka_partition", "kafka_offset")
    nxt = F.lead("published_at").over(w)
    expiry = add_days(F.col("published_at"), ttl_days)
    return acc.select(
        *KEY, "trip_count", F.col("published_at").alias("valid_from"),
        F.when(nxt.isNull(), expiry).otherwise(F.least(nxt, expiry)).alias("valid_to"),
    )


def store_as_of(acc: DataFrame, as_of: str, ttl_days: int = C.HISTORY_TTL_DAYS) -> DataFrame:
    """Compacted store as of ``as_of``: latest count per zone-hour among messages published
    by then, kept only when written within the retention (``published_at > as_of - ttl``)."""
    t = ntz(as_of)
    latest = latest_counts(acc.filter(F.col("published_at") <= t), with_messages=False)
    return latest.filter(F.col("published_at") > add_days(t, -ttl_days))


def recover_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected messages whose numbers were sent as text, read again, and whether they change the history store.

    One row per rejected message: ``outcome`` is 'applied' when it is now the latest publication for its
    zone-hour, 'superseded' when another one is, and 'unrecoverable' when it stays rejected. ``old_count`` is
    the zone-hour's count from accepted messages alone. ``parsed`` are all messages after :func:`parse_messages`;
    the ``value`` of accepted ones is not read.
    """
    rejected = parsed.filter(F.col("reason").isNotNull())
    again = parse_messages(rejected.select("kafka_partition", "kafka_offset", "published_at", "value", F.col("reason").alias("first_reason")), True)
    again = again.select("kafka_partition", "kafka_offset", "published_at", "value", F.col("first_reason").alias("reason"), *KEY, "trip_count")
    order = publication_order()
    known = accepted(parsed).groupBy(*KEY).agg(F.max_by("trip_count", order).alias("old_count"), F.max(order).alias("accepted_last"))
    last = again.filter(F.col("zone_id").isNotNull()).groupBy(*KEY).agg(F.max(order).alias("recovered_last"))
    rows = again.join(last, KEY, "left").join(known, KEY, "left")
    wins = (order == F.col("recovered_last")) & F.coalesce(order > F.col("accepted_last"), F.lit(True))
    outcome = F.when(F.col("zone_id").isNull(), "unrecoverable").when(wins, "applied").otherwise("superseded")
    return rows.select("kafka_partition", "kafka_offset", "reason", outcome.alias("outcome"), *KEY, "trip_count", "old_count", "published_at", "value")


def hourly_summary(store: DataFrame, *group: str) -> DataFrame:
    """Per event hour (of each ``group``) across the zones reported: zones, total, mean, sample std and peak."""
    y = F.col("trip_count")
    return store.groupBy(*group, "pickup_hour").agg(
        F.count(F.lit(1)).alias("zones"),
        F.sum(y).cast("long").alias("total_demand"),
        F.avg(y.cast("double")).alias("avg_demand"),
        F.stddev_samp(y.cast("double")).alias("std_demand"),
        F.max(y).cast("long").alias("peak_demand"),
    )


def window_close(ts: Column, delay_hours: int = C.WINDOW_CLOSE_DELAY_HOURS) -> Column:
    """When the weekly drift window of an event hour closes: its week's end plus the delay."""
    return add_hours(add_days(week_start_ts(ts), 7), delay_hours)


def late_messages(acc: DataFrame) -> DataFrame:
    """Accepted messages published at or after their week's drift window closed."""
    close = window_close(F.col("pickup_hour"))
    return acc.filter(F.col("published_at") >= close).select(
        "kafka_partition", "kafka_offset", "zone_id", "pickup_hour", "trip_count", "published_at",
        week_start_date(F.col("pickup_hour")).alias("week_start"),
        whole_minutes_between(close, F.col("published_at")).alias("delay_minutes"),
    )


def message_revisions(acc: DataFrame) -> DataFrame:
    """Zone-hours whose count changed on the stream, with the first and final count."""
    order = publication_order()
    return (
        acc.groupBy(*KEY)
        .agg(
            F.min_by("trip_count", order).alias("first_count"),
            F.max_by("trip_count", order).alias("last_count"),
            F.count_distinct("trip_count").alias("counts"),
            F.count(F.lit(1)).alias("messages"),
        )
        .filter(F.col("counts") >= 2)
    )


def message_quality_report(parsed: DataFrame) -> DataFrame:
    """Messages and bytes per publication day and decode outcome."""
    return parsed.groupBy(
        F.col("published_at").cast("date").alias("publish_date"),
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
    )


def week_keys(acc: DataFrame) -> DataFrame:
    """Each distinct event hour with its Monday window and the calendar-year / ISO-week key."""
    h = F.col("pickup_hour")
    return acc.select("pickup_hour").distinct().select(
        "pickup_hour",
        week_start_date(h).alias("week_start"),
        add_days(week_start_ts(h), 7).alias("week_end"),
        F.year(h).alias("ref_year"),
        F.weekofyear(h).alias("ref_week"),
    )


def stream_gaps(parsed: DataFrame, zone_min: int = C.ZONE_MIN, zone_max: int = C.ZONE_MAX) -> DataFrame:
    """Zone-hours the dense stream should have reported but did not.

    The expected grid is every zone with an accepted message times every hour
    between the first and last accepted hour.  The grid is generated over the
    zone domain, restricted to reporting zones with a broadcast semi-join
    (at most the domain size), and merged with accepted and rejected keys in
    a single aggregation instead of an anti-join plus a second join.
    """
    from hourcast.operators.panel import hour_zone_grid

    spark = parsed.sparkSession
    acc = parsed.filter(F.col("reason").isNull())
    b = acc.agg(F.min(hour_index(F.col("pickup_hour"))).alias("lo"),
                F.max(hour_index(F.col("pickup_hour"))).alias("hi")).first()
    schema = "zone_id int, pickup_hour timestamp_ntz, rejected bigint"
    if b["lo"] is None:
        return spark.createDataFrame([], schema)
    zones = acc.select("zone_id").distinct()
    grid = (
        hour_zone_grid(spark, int(b["lo"]), int(b["hi"]) - int(b["lo"]) + 1, zone_min, zone_max)
        .withColumnRenamed(C.SERIES, "zone_id").withColumnRenamed(C.BUCKET, "pickup_hour")
        .join(F.broadcast(zones), "zone_id", "left_semi")
        .select("zone_id", "pickup_hour", F.lit(1).alias("g"), F.lit(0).alias("a"), F.lit(0).alias("r"))
    )
    acc_keys = acc.select("zone_id", "pickup_hour", F.lit(0).alias("g"), F.lit(1).alias("a"), F.lit(0).alias("r"))
    named = parsed.filter(F.col("reason").isNotNull() & F.col("named_zone").isNotNull()
                          & F.col("named_hour").isNotNull())
    rej_keys = named.select(
        F.col("named_zone").alias("zone_id_l"),
        F.col("named_hour").try_cast("timestamp_ntz").alias("pickup_hour"),
        "named_hour",
    ).filter(
        F.col("pickup_hour").isNotNull()
        & (codec.iso_hour_text(F.col("pickup_hour")) == F.col("named_hour"))
        & F.col("zone_id_l").between(zone_min, zone_max)
    ).select(F.col("zone_id_l").cast("int").alias("zone_id"), "pickup_hour",
             F.lit(0).alias("g"), F.lit(0).alias("a"), F.lit(1).alias("r"))
    merged = grid.unionByName(acc_keys).unionByName(rej_keys).groupBy("zone_id", "pickup_hour").agg(
        F.max("g").alias("g"), F.max("a").alias("a"), F.sum("r").cast("long").alias("rejected"))
    return merged.filter((F.col("g") == 1) & (F.col("a") == 0)).select("zone_id", "pickup_hour", "rejected")


def export_key_values(store: DataFrame) -> DataFrame:
    """Store rows as (key, value) pairs for an online key-value store."""
    return store.select(codec.store_key(F.col("zone_id"), F.col("pickup_hour")).alias("key"),
                        F.col("trip_count").cast("long").alias("value"))


def reconcile(store: DataFrame, panel: DataFrame, stream_start: str = C.STREAM_START) -> DataFrame:
    """Stream counts against the trip panel for each zone-hour of the stream period.

    The panel side is restricted to zones that occur on the stream (a
    broadcast semi-join; zones are bounded by the domain) and the two sides
    meet in one full outer join on (zone, hour).
    """
    s = store.select("zone_id", "pickup_hour", F.col("trip_count").alias("stream_count"))
    zones = s.select("zone_id").distinct()
    p = (
        panel.filter(F.col(C.BUCKET) >= ntz(stream_start))
        .select(F.col(C.SERIES).alias("zone_id"), F.col(C.BUCKET).alias("pickup_hour"),
                F.col(C.TARGET).alias("panel_count"))
        .join(F.broadcast(zones), "zone_id", "left_semi")
    )
    j = p.join(s, ["zone_id", "pickup_hour"], "full_outer")
    return j.select("zone_id", "pickup_hour", F.col("panel_count").cast("long"), F.col("stream_count").cast("long"),
                    (F.col("stream_count") - F.col("panel_count")).cast("long").alias("diff"))
