"""Streaming upkeep of the clean telemetry and event tables.

The delivery streams are read with declared schemas and processed with ``foreachBatch``. Each
micro-batch is reduced to its latest row per key and written as its own partition of a change
table (``batch_id=<n>``, overwritten when a batch is replayed, so a restart never counts a
batch twice). The clean table is the change table merged on read: per key, the row with the
greatest ``ingest_seq``. Late rows are never dropped: no watermark limits the merge. Progress
lives in the checkpoint folder, so a stopped query resumes after its last committed batch.

Hourly means are maintained the same way: every batch recomputes only the (machine, hour)
cells it touched, from the merged readings of those cells, and writes them with the batch id
as version; the hourly table keeps each cell's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_signals.functions.columns import truncate_hour
from fleet_signals.operators.cleaning import latest_per_key, nan_free
from fleet_signals.params import SENSORS
from fleet_signals.session import path_status
from fleet_signals.sources.tables import SCHEMAS


def delivery_stream(spark: SparkSession, path: str, table: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a delivered table's Parquet files, with its declared schema. ``path`` is a
    folder of delivered or part files, one file, or a folder and a file-name pattern joined as
    ``folder/pattern`` when the folder holds other tables too."""
    reader = spark.readStream.schema(SCHEMAS[table])
    folder, _, pattern = path.rstrip("/").rpartition("/")
    status = None if any(ch in pattern for ch in "*?[") else path_status(spark, path)
    if status is None or not status.isDirectory():
        reader = reader.option("pathGlobFilter", pattern)
        path = folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _write_changes(batch: DataFrame, batch_id: int, store: str, by_day: str | None = None
                   ) -> None:
    """Write a batch's rows as partition ``batch_id`` (and by calendar day of ``by_day``, so
    readers of a time range prune the rest); a replayed batch overwrites its own partitions."""
    out = batch.withColumn("batch_id", F.lit(batch_id))
    parts = ["batch_id"]
    if by_day:
        # range-partitioned by (day, machine): a task writes a few days, a busy day may span
        # tasks, and the file count stays near days + tasks instead of days x tasks
        out = out.withColumn("day", F.to_date(by_day)).repartitionByRange("day", "machineID")
        parts = ["day", "batch_id"]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(store))


def merged(spark: SparkSession, store: str, schema: T.StructType, days=None) -> DataFrame:
    """The clean table: the change table merged on read (latest ingest_seq per key).
    ``days`` = (first, last) restricts it to a range of days, read from those partitions only."""
    changes = spark.read.parquet(store)
    if days is not None:
        changes = changes.where(F.col("day").between(days[0], days[1]))
    return latest_per_key(changes.select(*schema.fieldNames()))


def run_telemetry_latest(spark: SparkSession, source: str, store: str, checkpoint: str,
                         hourly_store: str | None = None, max_files_per_trigger: int | None = None,
                         ) -> None:
    """Process every available delivery once, then stop (restartable from ``checkpoint``).

    With ``hourly_store``, the touched hourly cells are recomputed after each batch."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(nan_free(batch))
        _write_changes(latest, batch_id, store, by_day="datetime")
        if hourly_store:
            _update_hourly(spark, latest, batch_id, store, hourly_store)

    q = (delivery_stream(spark, source, "telemetry", max_files_per_trigger).writeStream
         .foreachBatch(each_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def clean_telemetry_table(spark: SparkSession, store: str, days=None) -> DataFrame:
    return merged(spark, store, SCHEMAS["telemetry"], days)


def run_event_logs_latest(spark: SparkSession, sources: dict[str, str], store: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """One stream per event log (kind -> table file path), each with its own checkpoint and
    change table under ``store/<kind>``."""
    from fleet_signals.sources.tables import EVENT_LOGS
    for kind, table, code in EVENT_LOGS:
        if kind not in sources:
            continue

        def each_batch(batch: DataFrame, batch_id: int, kind=kind) -> None:
            _write_changes(latest_per_key(batch), batch_id, f"{store}/{kind}")

        q = (delivery_stream(spark, sources[kind], table, max_files_per_trigger).writeStream
             .foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint}/{kind}")
             .trigger(availableNow=True).start())
        q.awaitTermination()


def clean_event_logs(spark: SparkSession, store: str) -> DataFrame:
    """Union of the three clean logs as (kind, datetime, machineID, code, ingest_seq)."""
    from fleet_signals.sources.tables import EVENT_LOGS
    parts = []
    for kind, table, code in EVENT_LOGS:
        m = merged(spark, f"{store}/{kind}", SCHEMAS[table])
        parts.append(m.select(F.lit(kind).alias("kind"), "datetime", "machineID",
                              F.col(code).alias("code"), "ingest_seq"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


HOURLY_SCHEMA = T.StructType([
    T.StructField("machineID", T.LongType()), T.StructField("hour", T.TimestampNTZType()),
    T.StructField("n_readings", T.LongType())]
    + [T.StructField(s, T.DoubleType()) for s in SENSORS]
    + [T.StructField("version", T.LongType())])


def _update_hourly(spark: SparkSession, latest: DataFrame, batch_id: int, store: str,
                   hourly_store: str) -> None:
    touched = latest.select("machineID", truncate_hour("datetime").alias("hour")).distinct()
    span = touched.agg(F.to_date(F.min("hour")), F.to_date(F.max("hour"))).first()
    if span is None or span[0] is None:
        return
    readings = clean_telemetry_table(spark, store, (span[0], span[1]))
    cells = (readings.withColumn("hour", truncate_hour("datetime"))
             .join(touched, ["machineID", "hour"], "left_semi"))
    hourly = cells.groupBy("machineID", "hour").agg(
        F.count(F.lit(1)).alias("n_readings"), *[F.avg(s).alias(s) for s in SENSORS])
    _write_changes(hourly.withColumn("version", F.lit(batch_id).cast("long")), batch_id,
                   hourly_store)


def hourly_table(spark: SparkSession, hourly_store: str) -> DataFrame:
    """Latest version of every (machine, hour) cell."""
    cells = spark.read.schema(HOURLY_SCHEMA).parquet(hourly_store)
    g = cells.groupBy("machineID", "hour").agg(
        F.max(F.struct("version", "n_readings", *SENSORS)).alias("_r"))
    return g.select("machineID", "hour", "_r.n_readings", *[F.col("_r." + s).alias(s)
                                                             for s in SENSORS])
