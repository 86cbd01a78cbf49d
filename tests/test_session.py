"""The checkpoint folder is found on any session, without changing its settings."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from fleet_signals.session import checkpoint_dir, materialize
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
if sys.argv[1]:
    spark.sparkContext.setCheckpointDir(sys.argv[1])
assert checkpoint_dir(spark).startswith("file:" + sys.argv[1] if sys.argv[1] else "/")
assert checkpoint_dir(spark) == checkpoint_dir(spark) or not sys.argv[1]
assert materialize(spark.range(5), "numbers").count() == 5
assert spark.range(3).checkpoint().count() == 3
"""


def _run(tmp_path, folder):
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK_CONF")}
    env |= {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", SCRIPT, folder], env=env, check=True, timeout=120)


def test_session_without_any_checkpoint_folder(tmp_path):
    _run(tmp_path, "")


def test_only_the_context_has_a_checkpoint_folder(tmp_path):
    _run(tmp_path, str(tmp_path / "shared"))
