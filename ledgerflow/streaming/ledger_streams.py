"""Structured Streaming jobs over export files as they land.

Landed files are the unit of arrival: the file source hands every file to
exactly one micro-batch, and its progress lives in the query's checkpoint.

* :func:`start_raw_load` appends each micro-batch's files to the raw table
  as any incremental load does (copies once, last line per file dropped,
  stored lines left alone), so a replayed batch never doubles lines.
* :func:`start_source_totals` follows the raw table and keeps running totals
  per funding source in Spark's state store.
* :func:`start_volume_windows` counts export files and lines per day of
  production with an event-time watermark; windows behind the watermark are
  finalised and their state dropped.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow.functions.amounts import INVALID, TOTAL_TYPE
from ledgerflow.plans.incremental import append_new_lines
from ledgerflow.plans.raw import RAW_LAYER, stored_raw_schema
from ledgerflow.plans.trusted import clean_ledger
from ledgerflow.sources.layers import LayerStore, SnapshotPublisher
from ledgerflow.sources.tables import LedgerSpec

# Landed files taken per micro-batch. An export file holds a few thousand
# lines, so this keeps a micro-batch in the tens of megabytes: large enough
# that per-batch overhead stays small, small enough to bound batch memory.
FILES_PER_TRIGGER = 64

PARTITIONS = "spark.sql.shuffle.partitions"
# Partitions of the windows' state, one row per ledger and day: each costs files in every micro-batch.
WINDOW_PARTITIONS = 2


def lines_schema(spec: LedgerSpec) -> StructType:
    return StructType(
        [StructField("file_id", LongType()), StructField("line_no", LongType())]
        + [StructField(c, StringType()) for c in spec.text_columns]
    )


def start_raw_load(
    spark: SparkSession,
    landing_dir: str,
    store: LayerStore,
    spec: LedgerSpec,
    checkpoint: str,
    files_per_batch: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed line files into the ledger's raw table, one appended batch per micro-batch.

    dt_insert is the processing time of the micro-batch. A replayed micro-batch
    finds its lines stored and adds none. A long-running stream leaves many
    batches; fold them with :meth:`LayerStore.compact` while it is stopped.
    """
    stream = (
        spark.readStream.schema(lines_schema(spec))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_lines(store, batch, spec, dt.datetime.now(dt.timezone.utc))

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def running_totals(raw: DataFrame, spec: LedgerSpec, rate: Decimal) -> DataFrame:
    """Total and number of trusted lines per (id, name).

    Unreadable amounts are null, so they add nothing to a sum and only the count must leave them out. Filtering them
    out before would parse every amount twice, once for the filter and once for the sum.
    """
    trusted = F.count_if(F.col("amount_status") != INVALID)
    return (
        clean_ledger(raw, spec, rate).groupBy("id_fonte_recurso", "nome_fonte_recurso")
        .agg(F.sum(spec.amount).cast(TOTAL_TYPE).alias(spec.total), trusted.alias("lines"))
        .where("lines > 0")
    )


def start_source_totals(
    spark: SparkSession,
    store: LayerStore,
    spec: LedgerSpec,
    rate: Decimal,
    checkpoint: str,
    sink: str,
    files_per_batch: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Running totals per (id, name) over the ledger's raw table and the batches appended to it.

    Each raw row is cleaned and converted as the trusted job does; lines with
    an invalid amount are left out. The aggregation state lives in the
    checkpoint; every micro-batch rewrites the small totals table. A full
    refresh or compaction starts a new snapshot: start the totals anew after
    it, with a new checkpoint.
    """
    raw = (
        spark.readStream.schema(stored_raw_schema(spec))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(store.stream_path(RAW_LAYER, spec.ledger))
    )
    totals = running_totals(raw, spec, rate)
    publisher = SnapshotPublisher(store, "refined", sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publisher.publish(batch)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_volume_windows(
    spark: SparkSession,
    manifest_dir: str,
    manifest_schema: StructType,
    line_counts: DataFrame,
    store: LayerStore,
    checkpoint: str,
    sink: str,
    lateness: str,
    files_per_batch: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Files and lines per ledger and UTC day of production, as manifest rows stream in.

    ``line_counts`` holds (file_id, lines), the distinct lines of each file;
    it is joined to the stream as a static table. Windows are tumbling days
    on ``exported_at``; rows later than ``lateness`` behind the watermark are
    dropped. Updated windows are merged into the sink table by key.
    """
    files = (
        spark.readStream.schema(manifest_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(manifest_dir)
    )
    counted = files.join(line_counts, "file_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    windows = (
        counted.withWatermark("exported_at", lateness)
        .groupBy("ledger", F.window("exported_at", "1 day"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))
        .select(
            "ledger",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "files",
            F.col("lines").cast("bigint").alias("lines"),
        )
    )

    publisher = SnapshotPublisher(store, "refined", sink)
    keys, values = ["ledger", "window_start", "window_end"], ["files", "lines"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Each window keeps its newest figures. The batch is read once, as every reading updates the state anew.
        rows = batch.withColumn("newer", F.lit(True))
        if store.snapshots("refined", sink):
            rows = store.read("refined", sink, batch.schema).withColumn("newer", F.lit(False)).unionByName(rows)
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "newer").alias("newest"))
        publisher.publish(newest.select(*keys, "newest.*").coalesce(1))

    writer = windows.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # The query takes the session's number of partitions when it starts and keeps it in its checkpoint.
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(WINDOW_PARTITIONS))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, before)
