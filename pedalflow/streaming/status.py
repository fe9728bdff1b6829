"""Streaming jobs over station status: fan-out of landed feeds, the latest
status per station, and the change log maintained with keyed state.

Inputs are file streams (landed Parquet files); every job checkpoints its
progress so a stop and restart neither loses nor repeats input.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from pedalflow.functions import is_json
from pedalflow.operators import first_per_key, sequence_changes
from pedalflow.plans.status import (
    CHANGE_COLUMNS,
    LATEST_COLUMNS,
    TRACKED,
    snapshot_order,
    stage_station_status,
)
from pedalflow.session import ship_with_tasks
from pedalflow.sources.feeds import feed_station_elements, has_stations_array, is_json_object, stations_of
from pedalflow.streaming.compaction import table_rows
from pedalflow.streaming.tables import landed_file_stream, read_landed, read_upserted, upsert_writer

ship_with_tasks(sys.modules[__name__])

STATUS_FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
STATUS_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)
MESSAGE_COLUMNS = ["file_path", "data", "publish_time"]
MESSAGE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)
# Landed files that one micro-batch takes, so that it stays small however many wait.
FILES_PER_TRIGGER = 100
# Rows can land this long after their publish time.
LATENESS = "3 hours"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

CHANGE_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("publish_time", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in TRACKED]
)
# Snapshots are held and settled by stretches of three hours.
STRETCH_MICROS = 3 * 3_600_000_000
# Keyed state with timers needs this store.
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# --------------------------------------------------------------------------
# Fan-out of landed status feeds
# --------------------------------------------------------------------------


def fan_out_messages(feeds: DataFrame) -> DataFrame:
    """One stamped message per station object of each usable feed file.

    ``data`` is the station object with ``ingest_ts`` set to the landing
    time (ISO-8601 text) and ``feed_last_updated`` to the feed's
    ``last_updated`` (NULL if absent), replacing keys of those names; all
    other keys and values are kept as they were.
    """
    rows = feed_station_elements(feeds)
    station = F.from_json(F.col("station"), "map<string, variant>")
    kept = F.map_filter(station, lambda k, v: ~k.isin("ingest_ts", "feed_last_updated"))
    iso = F.date_format(F.col("modified_at"), ISO_FORMAT)
    stamps = F.create_map(
        F.lit("ingest_ts"),
        F.parse_json(F.concat(F.lit('"'), iso, F.lit('"'))),
        F.lit("feed_last_updated"),
        F.col("last_updated_json"),
    )
    return rows.select(
        "file_path",
        F.to_json(F.map_concat(kept, stamps)).alias("data"),
        F.col("modified_at").alias("publish_time"),
    )


def empty_feed_files(feeds: DataFrame) -> DataFrame:
    """Landed feed files that gave no messages."""
    produced = feed_station_elements(feeds).select("file_path").distinct()
    return feeds.select("file_path", "modified_at").join(produced, "file_path", "left_anti")


def empty_feed_reasons(feeds: DataFrame) -> DataFrame:
    """Landed feed files that gave no messages, with the first reason that holds."""
    body = F.col("body")
    reason = (
        F.when(~is_json(body), "unparseable")
        .when(~has_stations_array(body), "no_stations_array")
        .when(~F.exists(stations_of(body), is_json_object), "no_object_elements")
    )
    return feeds.select("file_path", "modified_at", reason.alias("reason")).filter(F.col("reason").isNotNull())


def run_fan_out(
    spark: SparkSession, feeds_path: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed feed files into the status stream table and return it."""
    source = landed_file_stream(spark, STATUS_FEED_SCHEMA, feeds_path, max_files_per_trigger)
    query = (
        fan_out_messages(source)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()
    return table_rows(spark, table_path, MESSAGE_TABLE_SCHEMA).select(*MESSAGE_COLUMNS)


# --------------------------------------------------------------------------
# Latest status per station
# --------------------------------------------------------------------------


def latest_status_updates(messages: DataFrame) -> DataFrame:
    """Streaming aggregate: per station, the last snapshot in snapshot order
    seen so far.  Late rows never replace a later snapshot."""
    staged = stage_station_status(messages).filter(F.col("station_id").isNotNull())
    order_key = F.struct(
        F.col("publish_time"),
        *[F.col(c) for c in TRACKED],
        F.col("is_installed"),
        F.col("last_reported"),
    )
    payload = F.struct(*[F.col(c) for c in LATEST_COLUMNS if c != "station_id"])
    latest = staged.groupBy("station_id").agg(F.max_by(payload, order_key).alias("s"))
    return latest.select("station_id", "s.*")


def run_latest_status(
    spark: SparkSession, messages_path: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    source = landed_file_stream(spark, STATUS_MESSAGE_SCHEMA, messages_path, max_files_per_trigger)
    query = (
        latest_status_updates(source)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_writer(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_upserted(spark, table_path, ["station_id"], LATEST_COLUMNS)


# --------------------------------------------------------------------------
# Change log with keyed state
# --------------------------------------------------------------------------


def records(snapshots: pd.DataFrame) -> list[list]:
    """Publish time in microseconds and the tracked values of each snapshot."""
    times = snapshots["publish_time"].astype("datetime64[us]").astype("int64")
    each = zip(times, *[snapshots[c] for c in TRACKED], strict=True)
    return [[int(time), *(None if pd.isna(v) else int(v) for v in values)] for time, *values in each]


def snapshot_rank(record: list) -> list:
    """Publish time, then tracked values ascending with NULLs first."""
    return [record[0], *((v is not None, v or 0) for v in record[1:])]


class StatusChanges(StatefulProcessor):
    """Holds a station's snapshots by stretches of time until the watermark has
    passed a stretch, then emits those that differ from the one before them.

    Only one stretch of one station is in memory at once: the others lie in
    the state store, in parts as they came."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "record string")
        self.held = handle.getMapState("held", "stretch bigint, part int", "records string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            stretches = defaultdict(list)
            for record in records(batch):
                stretches[record[0] // STRETCH_MICROS].append(record)
            for stretch, found in stretches.items():
                part = next(part for part in count() if not self.held.containsKey((stretch, part)))
                self.held.updateValue((stretch, part), (json.dumps(found),))
                if part == 0:
                    self.handle.registerTimer((stretch + 1) * STRETCH_MICROS // 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        stretch = expiredTimerInfo.getExpiryTimeInMs() * 1000 // STRETCH_MICROS - 1
        ready = []
        for part in count():
            held = self.held.getValue((stretch, part))
            if held is None:
                break
            ready += json.loads(held[0])
            self.held.removeKey((stretch, part))
        before = self.last.get()
        last = json.loads(before[0]) if before else None
        changed = []
        for record in sorted(ready, key=snapshot_rank):
            if last is None or record[1:] != last[1:]:
                changed.append(record)
            last = record
        self.last.update((json.dumps(last),))
        if changed:
            out = pd.DataFrame(changed, columns=["publish_time", *TRACKED]).astype(dict.fromkeys(TRACKED, "Int64"))
            out["publish_time"] = pd.to_datetime(out["publish_time"], unit="us")
            out.insert(0, "station_id", key[0])
            yield out

    def close(self) -> None:
        pass


def status_change_stream(messages: DataFrame) -> DataFrame:
    """Change rows emitted once the watermark (publish time minus the allowed
    lateness) has passed their stretch of time; state per station survives restarts."""
    staged = stage_station_status(messages).filter(F.col("station_id").isNotNull())
    snapshots = staged.select("station_id", "publish_time", *TRACKED).withWatermark("publish_time", LATENESS)
    return snapshots.groupBy("station_id").transformWithStateInPandas(StatusChanges(), CHANGE_SCHEMA, "append", "EventTime")


def flush_tail(changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Change rows for the snapshots the stream still holds in state.

    Each station's last emitted change row seeds a batch pass over the
    station's snapshots that come after it in snapshot order.  Snapshots the
    stream already processed after that row repeat its values and stay
    non-changes, so the result is exactly what the held snapshots add.  Used
    when the input has ended; together with the emitted rows it gives the
    change log of the whole input.
    """
    order_key = F.struct(F.col("publish_time"), *[F.col(c) for c in TRACKED])
    seeds = first_per_key(
        changes, ["station_id"], [F.col("publish_time").desc()] + [F.col(c).desc_nulls_last() for c in TRACKED]
    ).select("station_id", order_key.alias("__seed_key"))
    staged = stage_station_status(messages).filter(F.col("station_id").isNotNull()).select(*CHANGE_COLUMNS)
    after = staged.join(seeds, "station_id", "left").filter(
        F.col("__seed_key").isNull() | (order_key > F.col("__seed_key"))
    )
    seed_rows = first_per_key(
        changes, ["station_id"], [F.col("publish_time").desc()] + [F.col(c).desc_nulls_last() for c in TRACKED]
    ).select(*CHANGE_COLUMNS)
    both = after.select(*CHANGE_COLUMNS, F.lit(False).alias("__seed")).unionByName(
        seed_rows.withColumn("__seed", F.lit(True))
    )
    changed = sequence_changes(both, "station_id", F.to_date("publish_time"), snapshot_order(), TRACKED)
    return changed.filter(~F.col("__seed")).select(*CHANGE_COLUMNS)


def run_status_changes(
    spark: SparkSession,
    messages_path: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    flush: bool = True,
) -> DataFrame:
    """Run the change-log stream over the landed messages and return the log.

    With ``flush`` (the input has ended) the rows still held in state are
    added from a batch pass over the last stretch of input.
    """
    source = landed_file_stream(spark, STATUS_MESSAGE_SCHEMA, messages_path, max_files_per_trigger)
    changes = status_change_stream(source).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    store = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, STORE)
    try:  # a query keeps the store that is set when it starts
        query = changes.outputMode("append").trigger(availableNow=True).start(table_path)
    finally:
        spark.conf.set(STORE_SETTING, store)
    query.awaitTermination()
    emitted = spark.read.schema(CHANGE_SCHEMA).parquet(table_path).select(*CHANGE_COLUMNS)
    if not flush:
        return emitted
    messages = read_landed(spark, STATUS_MESSAGE_SCHEMA, messages_path)
    return emitted.unionByName(flush_tail(emitted, messages))
