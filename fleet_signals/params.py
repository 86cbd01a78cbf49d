"""Default parameters of the feature, sequence and model jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Sensor columns of the telemetry table, in stored order.
SENSORS = ("volt", "rotate", "pressure", "vibration")

# Trailing window sizes (rows) of the sensor statistics and of the error counts.
SENSOR_WINDOWS = (8, 32, 128)
ERROR_WINDOWS = (8, 32)


@dataclass(frozen=True)
class Params:
    """Knobs shared by the jobs; defaults follow the original pipeline."""

    input_len: int = 24          # L: forecaster input length (hourly rows)
    horizon: int = 8             # H: forecast length, also the look-ahead feature length
    label_horizon: int = 64      # rows ahead that a failure labels a reading
    hidden_units: int = 100
    batch_size: int = 2
    learning_rate: float = 3e-4
    epochs: int = 2
    boosting_rounds: int = 5000
    boosting_rate: float = 0.01
    tree_depth: int = 6
    seed: int = 1
    train_share: float = 0.9
    # Rows per ordered chunk: a machine's history is cut into chunks of this many rows so that
    # a machine with a huge share of the data is spread over many tasks.
    chunk_rows: int = 200_000
