"""Readers of the fleet tables exported as headered CSV files.

Columns are read as text against the declared layout plus one overflow column: a line with too
many fields fills the overflow and is dropped, a short line is padded with NULLs, and each field
is then converted with the same rules as the legacy line parser (two time layouts, whole machine
numbers, 'NA'/'NaN'/empty as NULL). The result does not depend on which columns a query selects.

Files carry no delivery sequence, so the readers add ``ingest_order``: (file path, split start,
row id), which grows with the line order inside a file and serves as the "last delivered" order
for ``latest_per_key(df, seq="ingest_order")``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_signals.functions.columns import nan_to_null
from fleet_signals.sources.legacy_csv import MISSING_TOKENS, parse_time, parse_whole
from fleet_signals.sources.tables import SCHEMAS

OVERFLOW = "_overflow"


def _text(c: str) -> Column:
    return F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c))


def _convert(field: T.StructField) -> Column:
    c = _text(field.name)
    if isinstance(field.dataType, T.TimestampNTZType):
        return parse_time(c).alias(field.name)
    if isinstance(field.dataType, (T.LongType, T.IntegerType)):
        return parse_whole(c).cast(field.dataType).alias(field.name)
    if isinstance(field.dataType, T.DoubleType):
        return nan_to_null(c.try_cast("double")).alias(field.name)
    return c.alias(field.name)


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read headered CSV exports of ``table`` (telemetry, maint, error_log, failures, machines)
    with its declared column order; bad lines are skipped as described above."""
    fields = [f for f in SCHEMAS[table].fields if f.name != "ingest_seq"]
    raw = T.StructType([T.StructField(f.name, T.StringType()) for f in fields]
                       + [T.StructField(OVERFLOW, T.StringType())])
    df = (spark.read.schema(raw).option("header", True).option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
          .csv(path))
    order = F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("row"))
    kept = df.where(F.col(OVERFLOW).isNull())
    out = kept.select(*[_convert(f) for f in fields], order.alias("ingest_order"))
    if table == "machines":
        return out.drop("ingest_order")
    return out


def read_loss_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless (step, loss) training-log files, one row per logged point."""
    return spark.read.schema("step DOUBLE, loss DOUBLE").option("header", False).csv(path)
