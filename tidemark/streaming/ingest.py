"""Continuous ingestion and batch-by-batch merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import millis_to_ts, seconds_to_ts
from tidemark.sources.access_log import malformed_lines, parse_access_lines, requests
from tidemark.streaming.io import start_batches, start_files, write_batch
from tidemark.streaming.merged import add_batch, read_merged


def sensor_readings(stream: DataFrame, *, replay_horizon: str = "10 minutes") -> DataFrame:
    """Readings with their arrival delay, one per seq. The stream arrives in
    ``ingest_ms`` order and a replay repeats its original ``ingest_ms``, so
    de-duplicating within a watermark on arrival time removes every replay
    with bounded state: a replay within the horizon meets its original in
    state, a later one is behind the watermark and discarded."""
    rows = (stream.withColumn("ingest_ts", millis_to_ts("ingest_ms"))
            .withWatermark("ingest_ts", replay_horizon)
            .dropDuplicatesWithinWatermark(["seq"]))
    return rows.select("seq", "sensor_id", seconds_to_ts("ts").alias("ts"), "level", "ingest_ts",
                       (F.col("ingest_ms") - F.col("ts") * 1000).alias("delay_ms"))


def start_sensor_ingest(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    return start_files(sensor_readings(stream), out, checkpoint)


def start_access_log_ingest(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Parse web-server lines per micro-batch into a request table and a
    quarantine table (each batch written under its id, so exactly once)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_lines(batch).persist()
        try:
            write_batch(requests(parsed), f"{out}/requests", batch_id)
            write_batch(malformed_lines(parsed), f"{out}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    return start_batches(lines, handle, checkpoint)


# --- current order state --------------------------------------------------------


def order_facts(events: DataFrame) -> DataFrame:
    """What each event of a batch adds to its order."""
    ts = seconds_to_ts("ts")
    return events.select(
        "order_id", F.array("seq").alias("seqs"), F.when(F.col("event_type") == "create", ts).alias("created_ts"),
        F.when(F.col("event_type") == "pay", F.struct(ts.alias("ts"), F.col("seq"), F.col("tx_id"))).alias("pay"))


def merged_facts(facts: DataFrame) -> DataFrame:
    """One row per order: its creation, its first payment and the numbers of its events."""
    return facts.groupBy("order_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("seqs")))).alias("seqs"),
                                         F.min("created_ts").alias("created_ts"), F.min("pay").alias("pay"))


def start_order_upsert(events: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of order events into the order table at ``table``.

    Events delivered again, also after a restart, change nothing."""
    return start_batches(events, lambda batch, i: add_batch(order_facts(batch), table, i, merged_facts), checkpoint)


def read_order_table(spark: SparkSession, table: str) -> DataFrame:
    return read_merged(spark, table, merged_facts).select(
        "order_id", "created_ts", F.col("pay.ts").alias("paid_ts"), F.col("pay.tx_id").alias("pay_tx_id"),
        F.size("seqs").cast("long").alias("events"), F.element_at("seqs", -1).alias("last_seq"))


def start_threshold_branches(stream: DataFrame, out: str, checkpoint: str, *, threshold: int = 5,
                             replay_horizon: str = "10 minutes") -> StreamingQuery:
    """Route each reading once: above ``threshold`` to ``out/side``, the rest
    (null levels included) to ``out/main``; one pass per micro-batch over the
    persisted batch, two writes."""
    rows = (stream.withColumn("ingest_ts", millis_to_ts("ingest_ms")).withWatermark("ingest_ts", replay_horizon)
            .dropDuplicatesWithinWatermark(["seq"])
            .select("seq", "sensor_id", seconds_to_ts("ts").alias("ts"), "level"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(F.col("level") > threshold), f"{out}/side", batch_id)
            write_batch(batch.where(~(F.col("level") > threshold) | F.col("level").isNull()), f"{out}/main", batch_id)
        finally:
            batch.unpersist()

    return start_batches(rows, handle, checkpoint)
