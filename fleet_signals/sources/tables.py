"""Declared schemas and readers of the fleet's Parquet tables.

Every reader projects the declared columns, so Catalyst prunes the scan to them, and casts to
the declared types instead of trusting what the files infer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_signals.params import SENSORS

TELEMETRY_SCHEMA = T.StructType(
    [T.StructField("datetime", T.TimestampNTZType()), T.StructField("machineID", T.LongType())]
    + [T.StructField(s, T.DoubleType()) for s in SENSORS]
    + [T.StructField("ingest_seq", T.LongType())]
)


def _event_schema(code: str) -> T.StructType:
    return T.StructType([
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("machineID", T.LongType()),
        T.StructField(code, T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
    ])


MAINT_SCHEMA = _event_schema("comp")
ERRORS_SCHEMA = _event_schema("errorID")
FAILURES_SCHEMA = _event_schema("failure")

MACHINES_SCHEMA = T.StructType([
    T.StructField("machineID", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("age", T.LongType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOSS_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

FAILURE_FLAGS_SCHEMA = T.StructType([
    T.StructField("failure_seq", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("flagged_at", T.TimestampNTZType()),
    T.StructField("ingest_seq", T.LongType()),
])

MACHINE_LISTINGS_SCHEMA = T.StructType([
    T.StructField("machineID", T.LongType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("model", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("ingest_seq", T.LongType()),
])

# Table name -> declared schema; the file of a table is ``<folder>/<name>.parquet``.
SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "maint": MAINT_SCHEMA,
    "error_log": ERRORS_SCHEMA,
    "failures": FAILURES_SCHEMA,
    "machines": MACHINES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "loss_log": LOSS_LOG_SCHEMA,
    "failure_flags": FAILURE_FLAGS_SCHEMA,
    "machine_listings": MACHINE_LISTINGS_SCHEMA,
}

# The code column of each event log, and the kind name the reports use for it.
EVENT_LOGS = (
    ("maint", "maint", "comp"),
    ("errors", "error_log", "errorID"),
    ("failures", "failures", "failure"),
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one fleet table from ``folder`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return conform(spark.read.parquet(path), SCHEMAS[name])


class Tables:
    """Lazy access to the fleet tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
