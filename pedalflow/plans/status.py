"""Station status: typing messages, the change log and availability reports.

Status messages are JSON objects of one feed station plus ``ingest_ts`` and
``feed_last_updated``, stamped with the broker's ``publish_time``.  Counts and
flags arrive in several spellings and are typed tolerantly (NULL when they
cannot be read).  Snapshots of a station are ordered by ``publish_time`` and
then by the seven tracked fields ascending with NULLs first; that order is
used by every report here so that ties always resolve the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions import is_json, json_scalar_texts, safe_long, tolerant_flag, with_json_scalars
from pedalflow.operators import first_per_key, next_in_sequence, sequence_changes
from pedalflow.plans.stations import feed_station_coverage, info_feeds, load_station_info, stage_station_info
from pedalflow.session import ensure_utc, table_path
from pedalflow.sinks import materialize_view, read_back, write_table
from pedalflow.sources import read_table
from pedalflow.sources.feeds import feed_station_elements

COUNTS = ["num_bikes_available", "num_ebikes_available", "num_docks_available", "num_bikes_disabled", "num_docks_disabled"]
FLAGS = ["is_installed", "is_renting", "is_returning"]
TRACKED = COUNTS + ["is_renting", "is_returning"]
STATUS_FIELDS = ["station_id", *COUNTS, *FLAGS, "last_reported", "ingest_ts"]
TYPED_FIELDS = ["station_id", *COUNTS, *FLAGS, "last_reported"]
STAGE_STATUS_COLUMNS = [*TYPED_FIELDS, "fetch_ingest_ts_raw", "publish_time"]
CHANGE_COLUMNS = ["station_id", "publish_time", *TRACKED]
LATEST_COLUMNS = ["station_id", "publish_time", *COUNTS, *FLAGS, "last_reported"]
STALE_AFTER_SEC = 3600
SLOT_SECONDS = 300


def _typed(text: dict[str, Column]) -> list[Column]:
    return (
        [text["station_id"].alias("station_id")]
        + [safe_long(text[c]).alias(c) for c in COUNTS]
        + [tolerant_flag(text[c]).alias(c) for c in FLAGS]
        + [safe_long(text["last_reported"]).alias("last_reported"), text["ingest_ts"].alias("fetch_ingest_ts_raw")]
    )


def typed_status_fields(doc: Column) -> list[Column]:
    """station_id, five counts, three flags and last_reported of a status
    JSON document, plus the fetch time text as ``fetch_ingest_ts_raw``."""
    return _typed(json_scalar_texts(doc, STATUS_FIELDS))


def with_typed_status(df: DataFrame, doc: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with the document parsed once per row, and the typed field
    columns computed from that parse."""
    parsed, text = with_json_scalars(df, doc, STATUS_FIELDS)
    return parsed, _typed(text)


def stage_station_status(messages: DataFrame) -> DataFrame:
    """One typed row per message, repeats included; invalid JSON gives NULL
    fields and keeps its publish time."""
    parsed, typed = with_typed_status(messages, "data")
    return parsed.select(*typed, "publish_time")


def snapshot_order() -> list[Column]:
    return [F.col("publish_time").asc()] + [F.col(c).asc_nulls_first() for c in TRACKED]


def snapshot_order_key() -> Column:
    """A struct that sorts like ``snapshot_order`` (struct fields compare
    NULLs first), for ``max``/``max_by`` aggregates."""
    return F.struct(F.col("publish_time"), *[F.col(c) for c in TRACKED])


def station_status_changes(staged: DataFrame) -> DataFrame:
    """Each station's first snapshot and every snapshot whose tracked fields
    differ NULL-safely from the previous one.  ``is_installed`` and
    ``last_reported`` are not tracked; A, B, A gives three rows.

    Snapshots are compared day by day per station, with each day's first
    snapshot compared to the station's last snapshot of its previous day, so
    a station with a very long history is spread over many tasks.
    """
    rows = staged.filter(F.col("station_id").isNotNull())
    day = F.to_date("publish_time")
    return sequence_changes(rows, "station_id", day, snapshot_order(), TRACKED).select(*CHANGE_COLUMNS)


def station_latest_status(staged: DataFrame) -> DataFrame:
    """Each station's last snapshot in snapshot order.

    Planned as a top-1 per station, limited on both sides of the shuffle.
    """
    rows = staged.filter(F.col("station_id").isNotNull())
    order = [F.col("publish_time").desc()] + [F.col(c).desc_nulls_last() for c in TRACKED] + [
        F.col("is_installed").desc_nulls_last(),
        F.col("last_reported").desc_nulls_last(),
    ]
    return first_per_key(rows, ["station_id"], order).select(*LATEST_COLUMNS)


def status_parse_failures(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used: invalid JSON, or no scalar station id."""
    sid = json_scalar_texts(F.col("data"), ["station_id"])["station_id"]
    reason = F.when(~is_json(F.col("data")), F.lit("malformed")).when(sid.isNull(), F.lit("no_station_id"))
    return messages.select("message_id", "publish_time", "data", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def station_capacity_mismatch(staged: DataFrame, info: DataFrame) -> DataFrame:
    """Snapshots whose bikes, docks and disabled counts do not add up to the
    declared capacity.  A station's capacity is used only when exactly one
    information row of that id carries a capacity."""
    cap = (
        info.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count("capacity").alias("n"), F.max("capacity").alias("capacity"))
        .filter(F.col("n") == 1)
        .select("station_id", "capacity")
    )
    parts = ["num_bikes_available", "num_docks_available", "num_bikes_disabled", "num_docks_disabled"]
    known = staged.filter(F.col("station_id").isNotNull())
    for c in parts:
        known = known.filter(F.col(c).isNotNull())
    reported = sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
    out = known.join(cap, "station_id").select(
        "station_id", "publish_time", "capacity", reported.alias("reported")
    )
    return out.withColumn("diff", F.col("reported") - F.col("capacity")).filter(F.col("diff") != 0)


def stale_station_reports(staged: DataFrame) -> DataFrame:
    """Per station, snapshots whose last report is over an hour older than
    the publish time."""
    rows = staged.filter(F.col("station_id").isNotNull() & F.col("last_reported").isNotNull())
    lag = F.unix_seconds("publish_time") - F.col("last_reported")
    agg = rows.groupBy("station_id").agg(
        F.count("*").alias("snapshots"),
        F.count_if(lag > STALE_AFTER_SEC).alias("stale"),
        F.max(lag).alias("max_lag_sec"),
    )
    return agg.filter(F.col("stale") > 0)


def station_availability_hourly(staged: DataFrame) -> DataFrame:
    """Per station and hour: snapshots, min/max bikes and docks, and the
    bikes and docks of the hour's last snapshot."""
    rows = staged.filter(F.col("station_id").isNotNull()).withColumn("hour", F.date_trunc("hour", "publish_time"))
    agg = rows.groupBy("station_id", "hour").agg(
        F.count("*").alias("snapshots"),
        F.min("num_bikes_available").alias("min_bikes"),
        F.max("num_bikes_available").alias("max_bikes"),
        F.min("num_docks_available").alias("min_docks"),
        F.max("num_docks_available").alias("max_docks"),
        F.max_by(F.struct("num_bikes_available", "num_docks_available"), snapshot_order_key()).alias("last"),
    )
    return agg.select(
        "station_id", "hour", "snapshots", "min_bikes", "max_bikes", "min_docks", "max_docks",
        F.col("last.num_bikes_available").alias("last_bikes"),
        F.col("last.num_docks_available").alias("last_docks"),
    )


def status_change_rate(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """Per station and day: snapshots polled, changes logged and their ratio."""
    polled = (
        staged.filter(F.col("station_id").isNotNull())
        .groupBy("station_id", F.to_date("publish_time").alias("day"))
        .agg(F.count("*").alias("snapshots"))
    )
    changed = changes.groupBy("station_id", F.to_date("publish_time").alias("day")).agg(F.count("*").alias("changes"))
    out = polled.join(changed, ["station_id", "day"], "left").fillna(0, ["changes"])
    return out.select(
        "station_id", "day", "snapshots", F.col("changes").cast("bigint").alias("changes"),
        (F.col("changes") / F.col("snapshots")).alias("change_ratio"),
    )


def five_minute_slot(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / SLOT_SECONDS) * SLOT_SECONDS)


def system_availability_timeline(staged: DataFrame) -> DataFrame:
    """System-wide availability per 5-minute slot: each station counted once,
    from its last snapshot in the slot.  Two aggregations, both with partial
    aggregation before their shuffle."""
    rows = staged.filter(F.col("station_id").isNotNull()).withColumn("slot", five_minute_slot(F.col("publish_time")))
    per_station = rows.groupBy("slot", "station_id").agg(
        F.max_by(
            F.struct("num_bikes_available", "num_ebikes_available", "num_docks_available", "is_renting"),
            snapshot_order_key(),
        ).alias("s")
    )
    return per_station.groupBy("slot").agg(
        F.count("*").alias("stations"),
        F.sum("s.num_bikes_available").alias("bikes"),
        F.sum("s.num_ebikes_available").alias("ebikes"),
        F.sum("s.num_docks_available").alias("docks"),
        F.count_if(F.col("s.is_renting") == 0).alias("not_renting"),
    )


def station_outage_intervals(changes: DataFrame) -> DataFrame:
    """Intervals when a station stopped renting or returning.

    An outage starts at a change row with the flag 0 whose previous row did
    not have 0, and ends at the next row whose flag is not 0 (NULL counts as
    not 0); it is open (NULL end) when no such row follows.  Both searches
    run per (station, day) and stitch days through per-day summaries, so a
    station with a very long change log is spread over many tasks.
    """
    day = F.to_date("publish_time")
    kinds = []
    for kind, flag in (("renting", "is_renting"), ("returning", "is_returning")):
        down = F.coalesce(F.col(flag) == 0, F.lit(False))
        rows = changes.withColumn("__down", down)
        rows = next_in_sequence(
            rows, "station_id", day, snapshot_order_key(), F.when(~F.col("__down"), F.col("publish_time")), "ended"
        )
        starts = sequence_changes(rows, "station_id", day, snapshot_order(), ["__down"]).filter("__down")
        kinds.append(
            starts.select(
                "station_id",
                F.lit(kind).alias("kind"),
                F.col("publish_time").alias("started"),
                "ended",
                ((F.unix_micros("ended") - F.unix_micros("publish_time")) / 60_000_000).alias("minutes"),
            )
        )
    return kinds[0].unionByName(kinds[1])


def state_spans(changes: DataFrame, staged: DataFrame) -> DataFrame:
    """The time from ``s`` to ``e`` during which one change row holds, with its
    bikes and docks available.

    A change row holds until the station's next change; the last one holds
    until the station's latest snapshot (zero length if that is itself).
    """
    latest = (
        staged.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.max("publish_time").alias("last_seen"))
    )
    rows = next_in_sequence(
        changes, "station_id", F.to_date("publish_time"), snapshot_order_key(), F.col("publish_time"), "next_change"
    )
    spans = rows.select(
        "station_id",
        F.col("publish_time").alias("s"),
        "next_change",
        "num_bikes_available",
        "num_docks_available",
    ).join(latest, "station_id", "left")
    return spans.withColumn("e", F.coalesce("next_change", "last_seen"))


def daily_segments(changes: DataFrame, staged: DataFrame) -> DataFrame:
    """Pieces of time per station and UTC day during which one change row
    holds: station_id, day, m (minutes), num_bikes_available,
    num_docks_available.

    Intervals are cut at UTC midnight with ``sequence`` over the days they
    touch.
    """
    spans = state_spans(changes, staged)
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("s"), F.to_date("e"))))
    day_start = F.to_timestamp(F.col("day"))
    day_end = F.to_timestamp(F.date_add(F.col("day"), 1))
    lo = F.greatest(F.col("s"), day_start)
    hi = F.least(F.col("e"), day_end)
    minutes = (F.unix_micros(hi) - F.unix_micros(lo)) / 60_000_000
    touched = days.filter((hi > lo) | ((F.col("s") == F.col("e")) & (F.col("day") == F.to_date("s"))))
    return touched.select("station_id", "day", minutes.alias("m"), "num_bikes_available", "num_docks_available")


def station_empty_full_minutes(changes: DataFrame, staged: DataFrame) -> DataFrame:
    """Minutes per station and day observed, with no bikes, and with no docks.
    NULL counts are neither empty nor full."""
    seg = daily_segments(changes, staged)
    return seg.groupBy("station_id", "day").agg(
        F.sum("m").alias("observed_min"),
        F.sum(F.when(F.col("num_bikes_available") == 0, F.col("m")).otherwise(F.lit(0.0))).alias("empty_min"),
        F.sum(F.when(F.col("num_docks_available") == 0, F.col("m")).otherwise(F.lit(0.0))).alias("full_min"),
    )


def station_daily_availability(changes: DataFrame, staged: DataFrame) -> DataFrame:
    """Time-weighted mean bikes and docks available per station and day.

    Each count is weighted by the minutes its change row holds within the
    day; minutes with a NULL count are left out of that mean (NULL when the
    day has none).
    """
    seg = daily_segments(changes, staged)
    bikes_min = F.when(F.col("num_bikes_available").isNotNull(), F.col("m"))
    docks_min = F.when(F.col("num_docks_available").isNotNull(), F.col("m"))
    agg = seg.groupBy("station_id", "day").agg(
        F.sum("m").alias("observed_min"),
        F.sum(F.col("m") * F.col("num_bikes_available")).alias("__bm"),
        F.sum(bikes_min).alias("__b"),
        F.sum(F.col("m") * F.col("num_docks_available")).alias("__dm"),
        F.sum(docks_min).alias("__d"),
    )
    return agg.select(
        "station_id",
        "day",
        "observed_min",
        F.when(F.col("__b") > 0, F.col("__bm") / F.col("__b")).alias("avg_bikes"),
        F.when(F.col("__d") > 0, F.col("__dm") / F.col("__d")).alias("avg_docks"),
    )


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def status_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "status_messages")


def staged_status(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return stage_station_status(status_messages(spark, source_dir))


def stage_station_status_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_view(staged_status(spark, source_dir), "stage_station_status")


def station_status_changes_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the change log in full; rerunning gives the same table."""
    path = path or table_path(spark, source_dir, "station_status_changes")
    write_table(station_status_changes(staged_status(spark, source_dir)), path)
    return read_back(spark, path, CHANGE_COLUMNS)


def station_latest_status_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_latest_status(staged_status(spark, source_dir))


def status_parse_failures_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the quarantine of unusable status messages."""
    ensure_utc(spark)
    path = path or table_path(spark, source_dir, "status_quarantine")
    status_parse_failures(status_messages(spark, source_dir)).write.mode("overwrite").parquet(path)
    return read_back(spark, path, ["message_id", "publish_time", "data", "reason"])


def station_capacity_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    info = stage_station_info(load_station_info(info_feeds(spark, source_dir)))
    return station_capacity_mismatch(staged_status(spark, source_dir), info)


def stale_station_reports_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return stale_station_reports(staged_status(spark, source_dir))


def station_availability_hourly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_availability_hourly(staged_status(spark, source_dir))


def status_change_rate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_status(spark, source_dir)
    return status_change_rate(staged, station_status_changes(staged))


def system_availability_timeline_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return system_availability_timeline(staged_status(spark, source_dir))


def station_outage_intervals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_outage_intervals(station_status_changes(staged_status(spark, source_dir)))


def station_empty_full_minutes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_status(spark, source_dir)
    return station_empty_full_minutes(station_status_changes(staged), staged)


def feed_station_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    info = stage_station_info(load_station_info(info_feeds(spark, source_dir)))
    return feed_station_coverage(staged_status(spark, source_dir), info)


FEED_EXPLODE_COLUMNS = ["file_path", "feed_last_updated", "publish_time", *TYPED_FIELDS]


def status_feed_explode(feeds: DataFrame) -> DataFrame:
    """Typed rows per station per landed feed, for batch backfills.

    A file landed twice gives its rows twice; ``publish_time`` is the file's
    landing time.
    """
    parsed, typed = with_typed_status(feed_station_elements(feeds), "station")
    return parsed.select("file_path", "feed_last_updated", F.col("modified_at").alias("publish_time"), *typed[:-1])


def status_feed_explode_report(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return status_feed_explode(read_table(spark, source_dir, "status_feeds"))


def station_daily_availability_report(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_status(spark, source_dir)
    return station_daily_availability(station_status_changes(staged), staged)
