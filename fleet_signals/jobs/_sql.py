"""SQL building blocks shared by the SQL statements of the jobs' results."""

from fleet_signals.params import SENSORS

# Clean readings: latest delivery per (machineID, datetime), NaN read as NULL.
CLEAN_READINGS_SQL = """
SELECT datetime, machineID,
       {nan_free},
       ingest_seq
FROM (SELECT *, row_number() OVER (PARTITION BY machineID, datetime ORDER BY ingest_seq DESC) AS rn_
      FROM telemetry) t
WHERE rn_ = 1
""".format(nan_free=",\n       ".join(
    f"CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS {s}" for s in SENSORS))


def latest_events_sql(table: str) -> str:
    """Latest delivery per (machineID, datetime) of an event log."""
    return f"""
SELECT * EXCLUDE (rn_)
FROM (SELECT *, row_number() OVER (PARTITION BY machineID, datetime ORDER BY ingest_seq DESC) AS rn_
      FROM {table}) t
WHERE rn_ = 1
"""


def normalized_sql(col: str) -> str:
    """Code with white space deleted, lower-cased, cut at the first ';'."""
    return f"split_part(lower(regexp_replace({col}, '\\s+', '', 'g')), ';', 1)"
