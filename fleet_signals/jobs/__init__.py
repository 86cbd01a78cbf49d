"""Runnable jobs: each takes a Spark session and the folder of the fleet tables and returns the
job's result as a DataFrame. Jobs that write tables put them under the checkpoint folder.

The ``*_SQL`` constants beside the jobs state the same results in plain SQL over the tables
(registered as views under their names); the tests compare both.
"""
