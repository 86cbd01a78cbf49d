"""Fleet telemetry analytics on Spark.

Builds failure-risk features, forecaster sequences, models and fleet reports from machine
telemetry, service, error and failure logs, as DataFrame jobs keyed by machine.
"""

from fleet_signals.params import Params

__all__ = ["Params"]
