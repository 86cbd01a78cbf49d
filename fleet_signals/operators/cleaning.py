"""De-duplication of the delivered tables: the last delivered version of each key wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_signals.functions.columns import nan_to_null
from fleet_signals.operators.ordering import BUCKET, day_bucket, repartitioned
from fleet_signals.params import SENSORS

KEYS = ("machineID", "datetime")


def latest_per_key(df: DataFrame, keys: Sequence[str] = KEYS, seq: str = "ingest_seq",
                   keep_bucket: bool = False) -> DataFrame:
    """Keep, per key, the row with the greatest ``seq`` (rows sharing it are copies).

    Written as one aggregation over ``max(struct(seq, ...))`` so copies are combined map-side.
    With ``keep_bucket`` the rows are shuffled by (machine, day) instead and the ``_bucket``
    column is kept, so the ordering step that follows needs no second shuffle.
    """
    keys = list(keys)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c != seq]
    if keep_bucket:
        df = repartitioned(df.withColumn(BUCKET, day_bucket("datetime")), "machineID", BUCKET)
        keys = keys + [BUCKET]
    agg = df.groupBy(*keys).agg(F.max(F.struct(seq, *rest)).alias("_r"))
    out = agg.select(*[F.col(c) if c in keys else F.col("_r." + c).alias(c) for c in cols])
    return out.select(*cols, BUCKET) if keep_bucket else out


def nan_free(tel: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Telemetry with NaN sensor values read as NULL."""
    return tel.select(*[nan_to_null(c).alias(c) if c in sensors else F.col(c) for c in tel.columns])


def clean_telemetry(tel: DataFrame, keep_bucket: bool = False) -> DataFrame:
    """One reading per (machineID, datetime), the greatest ingest_seq winning, NaN as NULL."""
    return latest_per_key(nan_free(tel), keep_bucket=keep_bucket)


def clean_events(events: DataFrame) -> DataFrame:
    """One event per (machineID, datetime), the greatest ingest_seq winning; codes untouched."""
    return latest_per_key(events)


def select_machines(readings: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Readings of the given machines; the filter reaches the Parquet scan."""
    ids = sorted({int(i) for i in ids})
    return readings.where(F.col("machineID").isin(ids))


def without_withdrawn(failures: DataFrame, flags: DataFrame) -> DataFrame:
    """Failure records that weren't withdrawn: the latest flag of each record (``failure_seq``) decides."""
    last = flags.groupBy("failure_seq").agg(F.max(F.struct("ingest_seq", "deleted")).alias("_f"))
    gone = last.where("_f.deleted").select(F.col("failure_seq").alias("ingest_seq"))
    return failures.join(gone, "ingest_seq", "left_anti").select(failures.columns)
