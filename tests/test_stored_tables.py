"""Written tables leave no shuffle files behind, so jobs of many steps don't fill the disk."""

import time

import pytest
from pyspark.sql import functions as F

from fleet_signals.jobs.cleaning import write_table


@pytest.fixture
def shuffled_bytes(spark):
    """Bytes in shuffle files that are newer than the test, after those being removed had time to go."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def sizes() -> dict[str, int]:
        files = disk.getAllFiles()
        return {f.getName(): f.length() for f in map(files.apply, range(files.size())) if f.getName().startswith("shuffle_")}

    before = sizes()

    def left() -> int:
        time.sleep(1)
        return sum(size for name, size in sizes().items() if name not in before)

    return left


def test_written_table(spark, shuffled_bytes):
    write_table(spark, spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert shuffled_bytes() == 0
